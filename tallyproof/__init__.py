"""Data-quality checks, verdicts and defect injection for large tables, on Apache Spark."""

__version__ = "0.1.0"
