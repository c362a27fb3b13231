"""Operators that prepare text, pages and embeddings for training language models."""
