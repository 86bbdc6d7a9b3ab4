"""Structured Streaming jobs that keep the rental aggregates current."""
