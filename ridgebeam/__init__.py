"""Tabular price modelling on Spark: sales ingestion, tuning, explainability and monitoring."""
