"""Models trained on stored traffic data, each evaluated against a simple baseline."""
