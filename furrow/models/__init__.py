"""Spark ML models that impute or validate survey answers."""
