"""Preparing text for language-model training: filtering, deduplication, cleaning, encoding.

Each module holds one operator over a DataFrame; ``jobs`` applies them to stored tables.
Nothing else in the library imports this package.
"""
