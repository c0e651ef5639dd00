"""Structured Streaming jobs over the command and request logs."""
