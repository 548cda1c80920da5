"""Incremental ingestion and time-and-attendance analytics for care providers, on PySpark."""

__version__ = "0.1.0"
