"""Data quality checks for the source trip data and the loaded tables."""
