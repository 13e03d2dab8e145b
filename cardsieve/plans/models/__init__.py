"""Model training, tuning, comparison and inference."""
