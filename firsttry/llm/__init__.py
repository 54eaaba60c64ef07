"""Operators that preprocess a text corpus for language model training.

They take DataFrames with ``doc_id`` and ``text`` and ignore other columns, regardless of name.
Null text is treated as empty, and an empty input produces an empty result. ``jobs`` applies
each operator to stored tables. Nothing else in the library depends on this package.
"""
