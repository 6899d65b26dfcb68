"""Streaming and batch analytics for social media statuses, built on PySpark."""

__version__ = "0.1.0"
