"""Quayside publishes events to Kafka, ingests them into Parquet and maintains the landed tables."""

__version__ = "0.1.0"
