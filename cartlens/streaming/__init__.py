"""Structured Streaming jobs over order lines as they arrive."""
