"""Structured Streaming jobs over landed pages (``raw_pages`` read as a stream)."""
