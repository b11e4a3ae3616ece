"""Operators: integrity checks, type conformance, deduplication, Silver rules, summaries and generators."""
