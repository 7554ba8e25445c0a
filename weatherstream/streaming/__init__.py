"""Structured Streaming jobs that consume the topic."""
