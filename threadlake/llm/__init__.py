"""Operators that prepare a text corpus for training language models.

Each module implements one DataFrame operator; ``jobs`` applies them to stored tables. Nothing
else in the library depends on this package.
"""
