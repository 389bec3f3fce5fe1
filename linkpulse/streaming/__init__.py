"""Structured Streaming jobs: running totals, boards, highlights and quarantine."""
