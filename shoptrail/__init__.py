"""Clickstream analytics and session-based recommendation on Apache Spark."""

__version__ = "0.1.0"
