"""Evaluation of screening models from their logged predictions."""
