"""Periodic sales-target planning on Spark."""

__version__ = "0.1.0"
