"""Data marts for people analytics, built as PySpark jobs."""

__version__ = "0.1.0"
