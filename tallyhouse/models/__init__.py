"""Spark ML models trained on order lines."""
