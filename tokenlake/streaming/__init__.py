"""Structured Streaming jobs sharing the batch transforms."""
