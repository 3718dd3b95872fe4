"""Vaccination follow-up and planning."""
