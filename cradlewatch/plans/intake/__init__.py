"""Ingestion, preparation and export of visit records."""
