"""Exact top-k nearest neighbours by the Jaccard similarity of token sets.

`overlapping_pairs` avoids self-joining on a single very common token. But when several such
*frequent* tokens occur in the same items, all pairs of those items qualify. An item's frequent tokens
are therefore handled separately as its *signature*, and candidate pairs come from two sources:

* pairs that also share an infrequent token, with fewer than `CROWDED_FROM` per item-token row;
* for pairs that share only frequent tokens, each item's top matches by signature alone. Among items
  with the same signature, those with fewer tokens are more similar, so only the smallest few are
  candidates. They are scored by block matrix multiplication, and each task emits only its top pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedmill.operators.graphs import explode_both_directions
from feedmill.operators.joins import lookup
from feedmill.operators.overlap import overlapping_pairs
from feedmill.operators.ranking import top_n_per_group
from feedmill.scratch import materialize
from feedmill.session import add_package_to_worker_path

CROWDED_FROM = 1000

# Number of items on each side of a block, and of tokens in each matrix multiplication.
_BLOCK = 2048


def nearest_by_jaccard(item_tokens: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return each item's `k` nearest neighbours as `item, place, other, shared, similarity`.

    `item_tokens` has distinct rows of `item, token`, both strings. Only items that share at least
    `min_shared` tokens qualify; ties are broken by ascending `other`.
    """
    item_tokens = materialize(item_tokens)
    # MinHash tends to put tokens with similar item sets in the same bucket, where those items are compared only once.
    bucket = xxhash64(*[F.min(xxhash64("item", lit(seed))) for seed in range(2)]).alias(
        "cell"
    )
    token_stats = item_tokens.groupBy("token").agg(count("*").alias("holders"), bucket)
    frequent_tokens = materialize(
        token_stats.filter(col("holders") >= CROWDED_FROM).drop("holders")
    )
    item_tokens = lookup(item_tokens, frequent_tokens, "token", "left")
    signature = sort_array(
        collect_list(when(isnotnull("cell"), xxhash64("token")))
    ).alias("signature")
    items = item_tokens.groupBy("item").agg(
        count("*").alias("size"), signature, collect_set("cell").alias("cells")
    )
    items = materialize(items)

    pairs = _infrequent_token_pairs(item_tokens, items, min_shared)
    if not frequent_tokens.isEmpty():
        pairs = pairs.union(_signature_pairs(items, k, min_shared))
        pairs = pairs.groupBy("item", "other").agg(
            F.max("shared").alias("shared"), F.max("sizes").alias("sizes")
        )
    scored = pairs.filter(col("shared") >= min_shared).withColumn(
        "similarity", expr("shared / (sizes - shared)")
    )
    ranked = top_n_per_group(scored, ["item"], [desc("similarity"), "other"], k)
    return ranked.select("item", "place", "other", "shared", "similarity")


def _infrequent_token_pairs(
    item_tokens: DataFrame, items: DataFrame, min_shared: int
) -> DataFrame:
    """Return `item, other, shared, sizes` for the ordered candidate pairs that share an infrequent token."""
    # Replace frequent tokens with dummy tokens common to all items that have any, too few to qualify a pair alone.
    dummy_count = least(size("signature"), lit(min_shared - 1))
    dummy_tokens = items.filter(dummy_count > 0).select(
        "item", explode(sequence(lit(1), dummy_count))
    )
    tokens = item_tokens.filter(isnull("cell")).selectExpr(
        "item", "'=' || token AS token"
    )
    tokens = tokens.union(dummy_tokens.selectExpr("item", "string(col)")).withColumn(
        "at", lit(0)
    )

    pairs = overlapping_pairs(tokens, min_shared)
    item_metadata = items.select(
        "item", struct("size", "signature", dummy_count.alias("stand_ins"))
    )
    for side in ("a", "b"):
        pairs = lookup(pairs, item_metadata.toDF(f"item_{side}", side), f"item_{side}")
    return pairs.select(
        explode_both_directions("item_a", "item_b").alias("item", "other"),
        expr(
            "shared - least(a.stand_ins, b.stand_ins) + size(array_intersect(a.signature, b.signature)) AS shared"
        ),
        expr("a.size + b.size AS sizes"),
    )


def _signature_pairs(items: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return each item's top matches from every block of candidates with which it may share frequent tokens."""
    add_package_to_worker_path()
    eligible = items.filter(size("signature") >= min_shared)
    # Keep k + 1 candidates, since an item is not its own neighbour.
    candidates = top_n_per_group(eligible, ["signature"], ["size", "item"], k + 1).drop(
        "place"
    )
    combined = eligible.withColumn("seeks", lit(True)).union(
        candidates.withColumn("seeks", lit(False))
    )
    bucketed = materialize(combined).withColumn("cell", explode("cells")).drop("cells")
    is_query = col("seeks")
    dims = [
        ceil(count_if(side) / _BLOCK).alias(name)
        for name, side in (("row", is_query), ("column", ~is_query))
    ]

    def assign_blocks(count_col: str, is_hashed: Column) -> Column:
        hashed_block = array(pmod(xxhash64("item"), count_col))
        return explode(
            when(is_hashed, hashed_block).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    def score_block(block: pa.Table) -> pa.Table:
        query_mask = block["seeks"].to_numpy()
        return _top_candidates(
            block.filter(query_mask),
            block.filter(~query_mask).sort_by("item"),
            k,
            min_shared,
        )

    sized = lookup(bucketed, bucketed.groupBy("cell").agg(*dims), "cell")
    grid = sized.withColumn("row", assign_blocks("row", is_query)).withColumn(
        "column", assign_blocks("column", ~is_query)
    )
    schema = "item string, other string, shared long, sizes long"
    return grid.groupBy("cell", "row", "column").applyInArrow(score_block, schema)


def _top_candidates(
    queries: pa.Table, candidates: pa.Table, k: int, min_shared: int
) -> pa.Table:
    shared = _count_shared_tokens(
        *(side["signature"].combine_chunks() for side in (queries, candidates))
    )
    sizes = queries["size"].to_numpy()[:, None] + candidates["size"].to_numpy()
    similarity = np.where(shared >= min_shared, shared / (sizes - shared), 0)
    selected = np.zeros(shared.shape, bool)
    rows = np.arange(len(queries))
    for _ in range(min(k + 1, len(candidates))):
        best = similarity.argmax(axis=1)
        selected[rows, best] |= similarity[rows, best] > 0
        similarity[rows, best] = 0
    query_idx, candidate_idx = np.nonzero(selected)
    item = queries["item"].take(query_idx)
    other = candidates["item"].take(candidate_idx)
    pairs = pa.table(
        {
            "item": item,
            "other": other,
            "shared": shared[selected],
            "sizes": sizes[selected],
        }
    )
    return pairs.filter(item.to_numpy() != other.to_numpy())


def _count_shared_tokens(*sides: pa.ListArray) -> np.ndarray:
    """Return the matrix of shared token counts between each list on one side and each list on the other."""
    tokens = [side.flatten().to_numpy() for side in sides]
    row_indices = [side.value_parent_indices().to_numpy() for side in sides]
    common_tokens = np.intersect1d(*tokens)
    shared = np.zeros([len(side) for side in sides], np.int64)
    for start in range(0, len(common_tokens), _BLOCK):
        chunk = common_tokens[start : start + _BLOCK]
        matrices = []
        for side, side_tokens, row_idx in zip(sides, tokens, row_indices):
            in_chunk = np.isin(side_tokens, chunk)
            matrix = np.zeros((len(side), len(chunk)), np.float32)
            matrix[row_idx[in_chunk], np.searchsorted(chunk, side_tokens[in_chunk])] = 1
            matrices.append(matrix)
        shared += (matrices[0] @ matrices[1].T).astype(np.int64)
    return shared
