"""Growth assessment against reference charts and targets."""
