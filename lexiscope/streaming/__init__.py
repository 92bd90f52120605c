"""Structured Streaming jobs over post lines."""
