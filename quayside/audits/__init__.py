"""Audit reports for Kafka topics, consumers and landed tables."""
