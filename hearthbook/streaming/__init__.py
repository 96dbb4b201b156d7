"""Structured Streaming jobs over arriving measurement values."""
