"""Structured Streaming jobs that incrementally update stored results as posts and uploads arrive."""
