"""Spark ML models trained on the cleaned tracks and encounters."""
