"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and
documents how it handles nulls and duplicate rows. It reads only the documented columns, so extra
input columns never collide with its internal ones.
"""
