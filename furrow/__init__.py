"""Furrow turns farm-survey exports into clean, normalised tables with PySpark."""

__version__ = "0.1.0"
