"""Data sources: Parquet tables, landing directories, Kafka topics and the schema registry."""
