"""DataFrame transformations that process all feeds at once."""
