"""Operators that prepare a text corpus for training language models.

They take a DataFrame with ``doc_id`` and ``text`` columns. No other martwright package depends on
them.
"""
