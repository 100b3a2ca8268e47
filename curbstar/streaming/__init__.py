"""Structured Streaming jobs that incrementally update tables from new files and change events."""
