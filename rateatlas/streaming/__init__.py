"""Structured Streaming jobs that incrementally update tables as objects and chunks land."""
