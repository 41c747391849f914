"""Skew-tolerant joins against tables that grow with the data.

Adaptive query execution (AQE) broadcasts a small table, and otherwise splits skewed keys across
tasks. However, it does not split a join that shares its partitioning with an adjacent operator, such
as an aggregation on the same key. A null-safe comparison gives the join its own partitioning, so
these joins can always be split, regardless of the surrounding plan.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedmill.functions.columns import all_not_null


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the non-key columns of `lookup_df` onto `df`; as in a regular join, null keys never match."""
    keys = [on] if isinstance(on, str) else on
    keys_not_null = all_not_null(*keys)
    return _null_safe_join(
        df.filter(keys_not_null) if how == "inner" else df,
        lookup_df.filter(keys_not_null),
        keys,
        how,
    )


def shuffled_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a `lookup` without broadcasting either side, for iterative algorithms.

    Broadcasts go through the driver. Spark limits the compressed size of each one, but not their
    total. A sort-merge join stays on the executors and can spill to disk.
    """
    return lookup(df, lookup_df.hint("merge"), on, how)


def filter_by_key_presence(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], wanted: bool = True
) -> DataFrame:
    """Keep rows whose key is present in `other_df`, or absent if `wanted` is false; null matches null."""
    return _null_safe_join(
        df,
        other_df.select(*keys).distinct(),
        keys,
        "left_semi" if wanted else "left_anti",
    )


def _null_safe_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        [col(left).eqNullSafe(col(right)) for left, right in key_aliases.items()],
    )
    return df.join(other_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
