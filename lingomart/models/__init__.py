"""Models trained on warehouse data, each with an evaluation report against a simple baseline."""
