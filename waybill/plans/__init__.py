"""The daily pipeline: CSV exports to bronze, silver and gold, and the reports served from gold."""
