"""Streaming jobs, each run until all available input is processed."""
