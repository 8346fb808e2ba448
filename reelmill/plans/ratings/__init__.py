"""Aggregations and data quality checks for the ratings."""
