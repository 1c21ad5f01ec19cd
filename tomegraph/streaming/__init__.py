"""Structured Streaming jobs that incrementally update stored tables as crawler output arrives."""
