"""Machine learning models trained on the stored readings."""
