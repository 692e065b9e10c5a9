"""Structured Streaming jobs that incrementally update saved tables from request feeds."""
