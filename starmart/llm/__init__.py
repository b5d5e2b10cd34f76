"""Operators for preparing language-model training data: filters, deduplication, mixing, encoding."""
