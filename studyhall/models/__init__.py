"""Prediction and scoring models trained on historical school data. ``jobs`` runs each on a directory of tables."""
