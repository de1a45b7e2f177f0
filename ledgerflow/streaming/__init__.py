"""Structured Streaming jobs built on the same batch rules."""
