"""Read-only analytics queries that take DataFrames and return a DataFrame."""
