"""Structured Streaming jobs over arriving web events, and the incremental batch load."""
