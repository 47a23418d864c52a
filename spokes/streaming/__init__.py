"""Structured Streaming versions of the trip and delivery jobs."""
