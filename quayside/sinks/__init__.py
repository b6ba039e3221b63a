"""Sinks for rows and messages: Parquet tables, Kafka topics and message folders."""
