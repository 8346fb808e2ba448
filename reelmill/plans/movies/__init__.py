"""The film table and its matching and provenance reports."""
