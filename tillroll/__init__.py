"""Retail sales analytics on PySpark: cleaning, reports, models and streams."""

__version__ = "0.2.0"
