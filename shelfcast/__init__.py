"""Retail demand forecasting and inventory risk planning on Apache Spark."""

__version__ = "0.1.0"
