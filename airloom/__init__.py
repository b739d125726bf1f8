"""Air-quality and weather feature engineering on Apache Spark."""

__version__ = "0.1.0"
