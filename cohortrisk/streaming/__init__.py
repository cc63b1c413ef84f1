"""Structured Streaming jobs: encode record extracts and score requests as they land."""
