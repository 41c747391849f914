"""Helpers for joining narrow operator results back to the full documents.

The join key is `doc_id` plus the hash of `text`, so ids may be null or duplicated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, xxhash64

from feedmill.scratch import materialize

BROADCAST_ROWS = 1_000_000


def text_hash() -> Column:
    """Return the hash of `text`, used to distinguish rows with the same `doc_id`."""
    return xxhash64("text").alias("text_hash")


def materialize_with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame for joining with the documents.

    Adds a broadcast hint if it has at most `BROADCAST_ROWS` rows, to avoid shuffling the document text.
    Larger DataFrames use a shuffle join.
    """
    materialized = materialize(df)
    return (
        broadcast(materialized)
        if materialized.count() <= BROADCAST_ROWS
        else materialized
    )


def filter_retained_documents(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the documents retained by `verdicts` (`doc_id, text_hash, stays` per row), with all their columns.

    Rows with the same id and text are deduplicated.
    """
    id_col, hash_col = (f"{prefix}_{uuid.uuid4().hex}" for prefix in ("id", "hash"))
    affected_keys = materialize_with_join_hint(
        verdicts.groupBy(col("doc_id").alias(id_col), col("text_hash").alias(hash_col))
        .agg(count("*").alias("n_rows"), F.max("stays").alias("stays"))
        .filter("n_rows > 1 OR NOT stays")
    )
    join_condition = col("doc_id").eqNullSafe(col(id_col)) & (
        text_hash() == col(hash_col)
    )
    unaffected_docs = docs.join(affected_keys, join_condition, "left_anti")
    duplicate_docs = docs.join(
        affected_keys.filter("stays"), join_condition, "left_semi"
    )
    return unaffected_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))
