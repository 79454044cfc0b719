"""Read-only data quality reports on the loaded tables."""
