"""Folds, the feature matrix, models and the end-to-end jobs built from operators."""
