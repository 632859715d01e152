"""Structured Streaming jobs over a sensor feed."""
