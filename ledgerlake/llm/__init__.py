"""Operators that turn a text corpus into training data: filters, deduplication, mixing and token files."""
