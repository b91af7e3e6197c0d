"""Incremental (streaming and batch-merge) maintenance of keyed tables."""
