"""Clean, model and report on bank transactions with Apache Spark."""

__version__ = "0.2.0"
