"""Fareword: PySpark jobs for taxi trip records and plain-text corpora."""

__version__ = "0.1.0"
