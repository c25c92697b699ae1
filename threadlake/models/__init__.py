"""Machine learning models trained on the stored answers and cards."""
