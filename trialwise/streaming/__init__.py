"""Structured Streaming jobs over arriving registry records and raw lines."""
