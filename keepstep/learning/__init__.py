"""Models trained on historical batches. They are advisory only and never modify a table."""
