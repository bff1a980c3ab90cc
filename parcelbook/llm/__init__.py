"""Operators for preparing language-model training data: deduplication, filtering, formatting and mixing."""
