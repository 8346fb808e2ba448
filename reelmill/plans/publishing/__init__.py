"""Jobs that write the published tables."""
