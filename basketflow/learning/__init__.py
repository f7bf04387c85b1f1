"""Machine learning models trained on order data, and their evaluation metrics."""
