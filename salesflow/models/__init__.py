"""Prediction and clustering models trained with Spark on the full staging tables."""
