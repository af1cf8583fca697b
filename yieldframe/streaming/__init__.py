"""Structured Streaming jobs over arriving production lines."""
