"""Population-level surveillance of warning signs and risk ratings."""
