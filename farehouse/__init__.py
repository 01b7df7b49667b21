"""A PySpark warehouse for taxi trip records: ingestion, data quality checks, reporting and prediction."""

__version__ = "0.1.0"
