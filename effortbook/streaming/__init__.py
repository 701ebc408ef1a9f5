"""Structured Streaming jobs that process incoming worklogs."""
