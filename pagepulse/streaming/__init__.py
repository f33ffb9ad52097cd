"""Incremental loads as Structured Streaming jobs over landed files."""
