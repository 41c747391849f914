"""Column expressions for timestamps, JSON, headers, Avro and text, composed from built-in Spark functions."""
