"""Readers and writers for tables, CSV files and strings, stored tables and synthetic cohorts."""
