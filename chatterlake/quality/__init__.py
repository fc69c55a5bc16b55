"""Data quality checks for bronze and gold tables, payloads and scraper health. Results are returned as DataFrames."""
