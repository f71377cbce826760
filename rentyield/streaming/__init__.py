"""Structured Streaming jobs that incrementally update result tables as feed data arrives."""
