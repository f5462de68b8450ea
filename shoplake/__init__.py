"""shoplake: an e-commerce data lake on Spark.

Change feeds of customers, products and orders land in a raw zone, move through
staging, preprocessed, master and curated zones behind data-quality gates, and are
combined into current tables. Customer features, SQL models with data tests and a
JSON activity stream complete the lake. Everything runs as DataFrame, Spark SQL or
Structured Streaming plans.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
