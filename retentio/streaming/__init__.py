"""Structured Streaming jobs over the transaction extract."""
