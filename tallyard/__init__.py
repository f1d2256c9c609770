"""Spark analytics for YARN container logs and monthly trip records."""

__version__ = "0.1.0"
