"""Retail analytics on Spark: clean sales, customer segments and product recommendations."""

__version__ = "0.1.0"
