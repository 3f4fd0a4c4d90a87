"""Batch jobs that write files and tables under an output root."""
