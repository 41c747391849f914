"""Predefined queries over a data directory, each a function `(spark, data_dir) -> DataFrame`.

The directory contains each table in `feedmill.schemas.TABLE_SCHEMAS` as `<name>.parquet`. A query that
wraps a job runs it once, writing under `spark.checkpoint.dir`, and returns the stored output.
Queries that can be expressed in SQL have a reference SQL file of the same name in their package; see `catalog`.
"""
