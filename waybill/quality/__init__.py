"""Data quality checks for each pipeline stage: raw CSV files, bronze and cleaned order lines."""
