"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a documents-like DataFrame; ``jobs`` applies
them to stored tables.  Every operator selects the columns it needs by name, so
extra columns of any name never clash with its own.
"""
