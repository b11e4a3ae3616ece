"""Structured Streaming jobs: Bronze appends, the keyed Silver merge and daily figures."""
