"""Machine learning models trained on the collection. Results are deterministic."""
