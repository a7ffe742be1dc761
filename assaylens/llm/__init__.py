"""Operators that prepare a text corpus for training language models.

Input documents have ``doc_id`` and ``text`` columns. All operators treat null text as empty, process text without
truncation, and are unaffected by extra columns, regardless of their names.
"""
