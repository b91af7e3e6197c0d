"""Operators and jobs that prepare text, conversations and vectors for training language models."""
