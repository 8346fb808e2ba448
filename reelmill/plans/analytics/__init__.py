"""Analytical queries over the prepared tables."""
