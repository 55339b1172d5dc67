"""Structured Streaming jobs that incrementally update tables as feeds arrive."""
