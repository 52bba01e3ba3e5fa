"""A PySpark warehouse for scholarly-work metadata: ingestion, validation, trends and reports."""

__version__ = "0.1.0"
