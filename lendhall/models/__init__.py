"""Models trained on the catalogue and loan history."""
