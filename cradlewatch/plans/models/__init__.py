"""Risk model training, comparison and inference."""
