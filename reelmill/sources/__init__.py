"""Readers for the scrape, catalog and ratings sources."""
