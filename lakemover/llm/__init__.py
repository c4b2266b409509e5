"""Operators that prepare a text corpus for training: cleaning, deduplicating, tokenizing and packing.

Nothing else in the library depends on this package. See `README.md` in this directory for details.
"""
