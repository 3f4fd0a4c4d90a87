"""Readers and writers: input tables, index documents, chunk files and stored tables."""
