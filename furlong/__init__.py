"""Race-day ingestion, place prediction, bet scoring and point clustering on Apache Spark."""

__version__ = "0.1.0"
