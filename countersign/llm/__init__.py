"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with the columns ``doc_id`` and ``text``, or return Columns. ``jobs`` applies
each of them to whole tables. Nothing else in the library depends on this package.
"""
