"""Data quality audits of the raw records."""
