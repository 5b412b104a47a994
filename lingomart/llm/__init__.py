"""Operators that prepare a text corpus for training language models.

Operators take and return DataFrames. Documents have ``doc_id`` and ``text`` columns; vectors have
``vec_id`` and ``embedding`` columns. Nothing else in the library depends on this package.
"""
