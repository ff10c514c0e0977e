"""Spark reports, table loads and streaming jobs for a membership-based online shop."""

__version__ = "0.1.0"
