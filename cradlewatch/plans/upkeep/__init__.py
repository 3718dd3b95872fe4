"""Incremental batch updates to stored tables."""
