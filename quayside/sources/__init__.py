"""Sources of messages and events: Kafka, Parquet folders and a seeded generator."""
