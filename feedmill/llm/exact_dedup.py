"""Sort-based exact deduplication using only built-in expressions.

Rows are range-partitioned using sampled boundaries, Spark's external sort makes equal contents
adjacent, and each row is compared in full with the previous one. Equality is never decided by a
hash alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    isnotnull,
    isnull,
    lag,
    least,
    length,
    lit,
    pmod,
    replace,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from feedmill.llm.rows import filter_retained_documents, text_hash
from feedmill.operators.joins import lookup
from feedmill.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"

# The range partition key is a content prefix of this length plus a content hash. This keeps the
# boundary sample small and spreads texts with a common prefix across partitions.
_SPLITTER_BYTES = 24

# Skewed contents, detected by sampling, are salted into buckets that are sorted separately and then
# merged. These settings only affect partitioning, never the result.
_SAMPLE_FRACTION = 1 / 32
_SAMPLED_ROWS_PER_SALT_BUCKET = 4
_MAX_SALT_BUCKETS = 20_000
_MAX_SKEWED_KEYS = 100_000


def group_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `doc_id, keep_id, group_size, kept, text_sha256, text_hash` for each `doc_id, text` row.

    Texts are duplicates if they are identical after removing ASCII whitespace; null counts as empty.
    The document with the most characters is kept, with ties broken by smallest id, nulls last. Repeated
    rows each count towards `group_size`, and exactly one row per group is `kept`. Other columns are
    ignored, and empty input produces empty output.
    """
    text = coalesce("text", lit(""))
    rank = struct(-length(text), isnull("doc_id"), "doc_id", text_hash())
    keyed = docs.select(
        _remove_whitespace(text).alias("content"),
        rank.alias("rank"),
        lit(1).cast("long").alias("size"),
    )
    keyed = keyed.withColumns(
        {
            "head": substring("content", 1, _SPLITTER_BYTES),
            "digest": xxhash64("content"),
        }
    )
    keyed = keyed.join(broadcast(_estimate_salt_buckets(docs, text)), "digest", "left")
    keyed = keyed.withColumn("share", pmod(xxhash64("rank"), "shares")).drop("shares")

    is_salted = isnotnull("share")
    runs = _find_duplicate_runs(keyed, ["head", "digest", "share"]).withColumn(
        "text_sha256", sha2("content", 256)
    )
    runs = materialize(
        runs.withColumn("content", when(is_salted & col("leads"), col("content")))
    )

    representatives = runs.filter(is_salted & col("leads")).withColumnRenamed(
        "run", "run_in_share"
    )
    merged = _find_duplicate_runs(representatives, ["head", "digest"]).selectExpr(
        "head",
        "digest",
        "share",
        "run_in_share AS run",
        "best",
        "size",
        "leads AS leads_all",
    )
    salted_rows = lookup(
        runs.filter(is_salted).drop("best", "size"),
        merged,
        ["head", "digest", "share", "run"],
    )
    return (
        runs.filter(~is_salted)
        .withColumn("leads_all", lit(True))
        .unionByName(salted_rows)
        .selectExpr(
            "rank.doc_id",
            "best.doc_id AS keep_id",
            "size AS group_size",
            "leads AND leads_all AS kept",
            "text_sha256",
            "rank.text_hash",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents, returning the rows that `group_exact_duplicates` keeps with all their columns."""
    return filter_retained_documents(
        docs, group_exact_duplicates(docs).withColumnRenamed("kept", "stays")
    )


def _remove_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace and cast to binary; literal replacements are much faster than a regex."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text).cast(
        "binary"
    )


def _estimate_salt_buckets(docs: DataFrame, text: Column) -> DataFrame:
    """Return the `digest` and salt bucket count (`shares`) of up to `_MAX_SKEWED_KEYS` heavily duplicated contents."""
    grouped_sample = docs.sample(_SAMPLE_FRACTION, seed=0).groupBy(
        xxhash64(_remove_whitespace(text)).alias("digest")
    )
    bucket_counts = grouped_sample.agg(
        least(
            floor(count("*") / _SAMPLED_ROWS_PER_SALT_BUCKET), lit(_MAX_SALT_BUCKETS)
        ).alias("shares")
    )
    return materialize(
        bucket_counts.filter("shares > 1")
        .orderBy(desc("shares"))
        .limit(_MAX_SKEWED_KEYS)
    )


def _find_duplicate_runs(df: DataFrame, place: Sequence[str]) -> DataFrame:
    """Partition by the `place` columns, sort by `content` and `rank`, and find runs of equal content.

    Adds `run` (the run number within the window partition), `leads` (whether the row is first in its
    run) and `best` (the run's minimum rank), and replaces `size` with the run's total.
    """
    ordered_window = Window.partitionBy(*place).orderBy("content", "rank")
    run_window = Window.partitionBy(*place, "run")
    return (
        df.repartitionByRange(*place)
        .withColumn(
            "leads", ~lag("content").over(ordered_window).eqNullSafe(col("content"))
        )
        .withColumn(
            "run",
            count_if("leads").over(
                ordered_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumns(
            {
                "best": F.min("rank").over(run_window),
                "size": F.sum("size").over(run_window),
            }
        )
    )
