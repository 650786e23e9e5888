"""Operators that turn a raw text corpus into training data for language models.

A corpus is any DataFrame with an integer ``doc_id`` and a ``text`` column. The operators read only
the columns they reference explicitly, so extra columns never cause name collisions. Nothing else in
the library imports this package.
"""
