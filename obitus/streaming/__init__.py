"""Structured Streaming jobs over register files as they arrive."""
