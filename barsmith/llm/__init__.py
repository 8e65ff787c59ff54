"""Operators for preparing language-model training data: deduplication, filtering, mixing, packing."""
