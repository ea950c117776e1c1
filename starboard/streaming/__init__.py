"""Restartable Structured Streaming jobs over the review collection and the
staged documents; micro-batch outputs are appended exactly once."""
