"""Product analytics on the silver layer: sales, pricing, margins and market basket analysis."""
