"""Exact search for pairs of items that share several tokens, using prefix filtering.

A self-join on token is quadratic in the frequency of the most common token. But if a pair must
share `k` tokens, the rarest of those is not among the `k - 1` most common tokens of either item
(Chaudhuri, Ganti and Kaushik, ICDE 2006). These tokens are therefore deferred: candidates come only
from the remaining tokens (the prefix), and the deferred ones are verified per candidate. No pair is
missed, and the most frequent tokens never enter the self-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from feedmill.functions.columns import floor_div
from feedmill.operators.joins import lookup
from feedmill.operators.ranking import top_n_per_group
from feedmill.scratch import materialize

# Items that share a frequent token are salted into slices of about this size for comparison.
SLICE_SIZE = 512


def overlapping_pairs(
    item_tokens: DataFrame, min_shared: int, tolerance: int = 0
) -> DataFrame:
    """Return pairs `item_a < item_b` whose `shared` token count is at least `min_shared` (2 or more).

    `item_tokens` has one row per `item` and `token`, with an integer `at`. Two items share a token if
    their `at` values differ by at most `tolerance`; `first_at` is the minimum `at` among shared tokens.
    """
    token_counts = (
        item_tokens.groupBy("token")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    # A token that occurs in only one item cannot produce a match.
    shared_tokens = materialize(lookup(item_tokens, token_counts, "token"))
    most_frequent = top_n_per_group(
        shared_tokens, ["item"], [desc("holders"), "token"], min_shared - 1
    )
    deferred = materialize(most_frequent.drop("holders"))
    prefix_tokens = shared_tokens.join(deferred, ["item", "token"], "left_anti")

    candidates = materialize(
        _aggregate_matches(_join_on_tokens(prefix_tokens, tolerance))
    )
    deferred_matches = _match_deferred_tokens(
        candidates, deferred, shared_tokens, tolerance
    )
    return _aggregate_matches(candidates.unionByName(deferred_matches)).filter(
        col("shared") >= min_shared
    )


def _join_on_tokens(prefix_tokens: DataFrame, tolerance: int) -> DataFrame:
    """Run a salted self-join on token, matching rows in the same or the next bin of `at`."""
    binned = prefix_tokens.select(
        "item", "token", "at", floor_div(col("at"), tolerance + 1).alias("cell")
    )
    slice_counts = binned.groupBy("token", "cell").agg(
        ceil(count("*") / SLICE_SIZE).alias("slices")
    )
    probe_bins = [col("cell"), col("cell") + 1] if tolerance else [col("cell")]

    right = lookup(binned, slice_counts, ["token", "cell"]).select(
        "token",
        "cell",
        pmod(xxhash64("item"), "slices").alias("slice"),
        _item_struct("host"),
    )
    probes = binned.select(
        "token", _item_struct("guest"), explode(array(*probe_bins)).alias("cell")
    )
    left = lookup(probes, slice_counts, ["token", "cell"]).withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    matches = left.join(right, ["token", "cell", "slice"]).filter(
        f"guest < host AND host.at - guest.at <= {tolerance}"
    )
    return matches.select(
        least("guest.item", "host.item").alias("item_a"),
        greatest("guest.item", "host.item").alias("item_b"),
        lit(1).alias("shared"),
        col("guest.at").alias("first_at"),
    )


def _match_deferred_tokens(
    candidates: DataFrame, deferred: DataFrame, tokens: DataFrame, tolerance: int
) -> DataFrame:
    """Return one match per token that both items of a candidate pair share and at least one deferred."""
    pair_cols = ["item_a", "item_b"]
    pair_items = candidates.select(*pair_cols, explode(array(*pair_cols)).alias("item"))
    other_item = when(col("item") == col("item_a"), col("item_b")).otherwise(
        col("item_a")
    )
    probes = lookup(pair_items, deferred, "item").select(
        *pair_cols, "token", col("at").alias("asked_at"), other_item.alias("item")
    )
    return (
        lookup(probes, tokens, ["item", "token"])
        .filter(F.abs(col("at") - col("asked_at")) <= tolerance)
        .select(
            *pair_cols,
            "token",
            lit(1).alias("shared"),
            least("at", "asked_at").alias("first_at"),
        )
        .distinct()
        .drop("token")
    )


def _item_struct(name: str) -> Column:
    return struct("at", "item").alias(name)


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("item_a", "item_b").agg(
        F.sum("shared").alias("shared"), F.min("first_at").alias("first_at")
    )
