"""Cleaning and profiling the Wikipedia scrape."""
