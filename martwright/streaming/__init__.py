"""Structured Streaming jobs that incrementally update the marts as input data arrives."""
