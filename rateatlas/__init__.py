"""Spark jobs for processing health insurer index documents, which map plans to rate files."""

__version__ = "0.1.0"
