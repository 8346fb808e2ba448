"""Ingestion and validation of the daily files."""
