"""Clean, deduplicate and monitor event streams with Apache Spark."""

__version__ = "0.1.0"
