"""Weather telemetry on Apache Spark: ingestion, streaming summaries, maintenance and analytics."""

__version__ = "0.1.0"
