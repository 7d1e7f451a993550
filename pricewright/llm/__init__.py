"""Operators that prepare a text corpus for training language models.

Operators take and return DataFrames. *Documents* have at least ``doc_id`` and ``text``, either of
which may be null or duplicated. Reporting operators return one row per input row, including
duplicates. Filtering and rewriting operators pass all other columns through, regardless of name.
"""
