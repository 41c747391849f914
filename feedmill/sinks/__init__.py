"""Output sinks: topics and Parquet tables with atomic batch writes and upserts."""
