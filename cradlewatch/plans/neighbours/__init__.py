"""Nearest-neighbour search and the queries that use it."""
