"""Operators that turn web archives and raw documents into training data for language models.

Nothing else in the library depends on this package.
"""
