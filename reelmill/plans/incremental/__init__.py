"""Daily incremental merges into stored tables."""
