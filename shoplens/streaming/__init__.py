"""Structured Streaming jobs over order lines and web sessions as they arrive."""
