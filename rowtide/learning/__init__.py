"""Machine learning models trained on lake data."""
