"""Operators that turn a raw text corpus into training data for language models.

Input tables need ``doc_id`` and ``text`` columns and may include others. Nothing else in the
library depends on this package.
"""
