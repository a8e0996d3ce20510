"""Structured Streaming jobs over transaction extract files as they land."""
