"""Structured Streaming jobs: quote deliveries upserted into prices, and quarterly filing
sentiment maintained as filing lists and documents arrive."""
