"""Group near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Collapse documents with identical shingle sets into one *node*.
2. Index each node by every (coordinate, value) pair in its signature. Near duplicates share many
   posting lists, so they must share one in their *prefixes* (their shortest lists). Prefix filtering
   skips the long lists caused by boilerplate.
3. Group posting lists with the same minimum node into a *bucket* (the `cell` column), so each text is
   shuffled once per bucket instead of once per list or pair. Within a bucket, merge the lists to count
   collisions, verify candidate pairs on their full shingle sets, and emit only edges that merge groups.
4. Split buckets too large for one task into blocks, replicating the bucket's most representative node,
   the *anchor*, to each. This resolves large duplicate clusters in linear time. Only nodes outside the
   anchor's group are then compared against all other blocks, so no edge is missed.
5. Compute connected components over the edges to get the final groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedmill.llm.batches import map_texts, readable
from feedmill.llm.minhash import SKETCH_SCHEMA, MinHash
from feedmill.llm.rows import (
    materialize_with_join_hint,
    filter_retained_documents,
    text_hash,
)
from feedmill.operators.graphs import connected_components
from feedmill.operators.joins import filter_by_key_presence, lookup
from feedmill.scratch import materialize

BLOCK_BYTES = 4 << 20

# Per-node overhead added to the text size, which caps the number of short texts in a block.
_NODE_BYTES = 4 << 10
# Merging buckets is only an optimization, so it does not need to run to convergence.
_MERGE_STEPS = 2


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, kept, text_hash, stays` for each `doc_id, text` row.

    Text is split on ASCII whitespace, with A-Z lowercased. `component_id` is the smallest id in the
    row's connected component of near duplicates, and `kept` is true if it equals the row's own id. If
    several texts in a group share that id, `stays` is true for only one of them. Null ids sort last,
    and duplicate rows get the same result.

    Texts are never truncated. Null, empty and blank texts have no shingles and match nothing. Other
    columns are ignored, and empty input returns an empty DataFrame. `block_bytes` controls task size
    and does not affect the result.
    """
    sketch = map_texts(minhash.sketch, "text", SKETCH_SCHEMA).alias("sketch")
    estimated_bytes = (octet_length("text").cast("long") + _NODE_BYTES).alias("weight")
    sketches = (
        docs.select("doc_id", text_hash(), estimated_bytes, sketch)
        .select("*", "sketch.*")
        .drop("sketch")
    )
    indexed_sketches = materialize(
        sketches.withColumn("row", monotonically_increasing_id())
    )

    doc_key = struct(isnull("doc_id"), "doc_id", "text_hash")
    first_doc = F.min(
        struct(doc_key.alias("identity"), col("row").alias("node"), "weight")
    ).alias("first")
    nodes = materialize(
        indexed_sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(first_doc)
        .select("fingerprint", "first.*")
    )

    signatures = indexed_sketches.selectExpr("row AS node", "signature")
    excluded_ids = materialize_with_join_hint(
        signatures.select("node").join(nodes, "node", "left_anti")
    )
    buckets = _merge_buckets(
        _assign_candidate_buckets(
            signatures.join(excluded_ids, "node", "left_anti"), minhash
        )
    )
    members = materialize_with_join_hint(
        _split_buckets_into_blocks(lookup(buckets, nodes, "node"), block_bytes)
    )
    texts = materialize(
        _get_node_texts(docs, filter_by_key_presence(nodes, members, ["node"]))
    )
    components = connected_components(
        _build_duplicate_edges(members, texts, minhash, block_bytes)
    )

    component_nodes = materialize(
        lookup(components, nodes.select("node", "identity"), "node")
    )
    canonical_by_node = lookup(
        component_nodes.drop("identity"),
        component_nodes.groupBy("leader").agg(F.min("identity").alias("head")),
        "leader",
    )
    canonical_by_fingerprint = lookup(nodes, canonical_by_node, "node", "left").select(
        "fingerprint", coalesce("head", "identity").alias("head")
    )
    canonical_key = coalesce("head", doc_key)
    return lookup(
        indexed_sketches, canonical_by_fingerprint, "fingerprint", "left"
    ).select(
        "doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        canonical_key["doc_id"].eqNullSafe(col("doc_id")).alias("kept"),
        "text_hash",
        canonical_key.eqNullSafe(doc_key).alias("stays"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per group found by `group_near_duplicates`, preserving all columns."""
    return filter_retained_documents(docs, group_near_duplicates(docs, minhash))


def _assign_candidate_buckets(signatures: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `node, typicality, cells`, where `cells` has the buckets of any shared lists in the node's prefix."""
    # Range-partition by both key and node to spread long posting lists across tasks.
    postings = signatures.select(explode("signature").alias("key"), "node")
    sorted_postings = postings.repartitionByRange("key", "node").sortWithinPartitions(
        "key"
    )
    shared_by_node = sorted_postings.mapInArrow(
        _drop_singleton_postings, postings.schema
    ).groupBy("node")
    candidates = shared_by_node.agg(collect_list("key").alias("keys")).filter(
        size("keys") >= minhash.min_collisions
    )
    postings = materialize(candidates).select(explode("keys").alias("key"), "node")

    list_stats = (
        postings.groupBy("key")
        .agg(count("*").alias("size"), F.min("node").alias("cell"))
        .filter("size > 1")
    )
    lists_by_size = sort_array(collect_list(struct("size", "key", "cell"))).alias(
        "lists"
    )
    node_lists = (
        lookup(postings, list_stats, "key")
        .groupBy("node")
        .agg(lists_by_size, F.sum("size").alias("typicality"))
    )
    # The dropped singleton lists are a node's shortest, so they still count toward its prefix length.
    prefix = F.slice(
        "lists.cell", 1, greatest(size("lists") - minhash.min_collisions + 1, lit(0))
    )
    return materialize(
        node_lists.select("node", "typicality", array_distinct(prefix).alias("cells"))
    )


def _merge_buckets(node_buckets: DataFrame) -> DataFrame:
    """Return `node, typicality, cell` after remapping each bucket to the minimum bucket of the node with its id.

    This co-locates a near-duplicate group's posting lists in one bucket, so each text is shuffled about once.
    """
    bucket_mapping = node_buckets.select(
        col("node").alias("cell"), array_min("cells").alias("into")
    )
    members = node_buckets.select("node", "typicality", explode("cells").alias("cell"))
    for _ in range(_MERGE_STEPS):
        members = (
            lookup(members, bucket_mapping, "cell", "left")
            .withColumn("cell", coalesce("into", "cell"))
            .drop("into")
        )
    return members.distinct()


def _drop_singleton_postings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop postings with a unique key from key-sorted batches, keeping boundary rows as keys may span batches."""
    for batch in batches:
        keys = batch["key"].to_numpy()
        matches_previous = np.ones(len(keys) + 1, bool)
        matches_previous[1:-1] = keys[1:] == keys[:-1]
        yield batch.filter(matches_previous[:-1] | matches_previous[1:])


def _split_buckets_into_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return `cell, node, weight` with each bucket's `anchor` and number of `blocks`, dropping singleton buckets."""
    bucket_stats = members.groupBy("cell").agg(
        count("*").alias("n_nodes"),
        ceil(F.sum("weight") / block_bytes).alias("blocks"),
        F.max(struct("typicality", "node"))["node"].alias("anchor"),
    )
    return lookup(
        members.select("cell", "node", "weight"),
        bucket_stats.filter("n_nodes > 1").drop("n_nodes"),
        "cell",
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `node, text` for the given nodes."""
    node_keys = materialize_with_join_hint(nodes.select("node", "identity"))
    join_condition = col("doc_id").eqNullSafe(col("identity.doc_id")) & (
        text_hash() == col("identity.text_hash")
    )
    matched_docs = docs.select("doc_id", "text").join(node_keys, join_condition)
    return matched_docs.select("node", readable("text").alias("text")).dropDuplicates(
        ["node"]
    )


def _build_duplicate_edges(
    members: DataFrame, texts: DataFrame, minhash: MinHash, block_bytes: int
) -> DataFrame:
    """Return edges `u, v` with the same connected components as the full set of near-duplicate pairs."""
    is_anchor = col("node") == col("anchor")
    block_members = lookup(texts, members, "node").withColumns(
        {"group": col("node"), "probing": lit(True)}
    )
    block_members = block_members.withColumn(
        "block",
        explode(
            when(is_anchor, _all_block_ids("blocks")).otherwise(
                _assigned_block_ids("blocks")
            )
        ),
    )
    block_groups = materialize(_join_groups(block_members, ["cell", "block"], minhash))
    edges = block_groups.selectExpr("node AS u", "joined AS v")

    multi_block_members = members.filter("blocks > 1")
    if not multi_block_members.isEmpty():
        groups = block_groups.selectExpr("cell", "node", "joined AS group").distinct()
        multi_block_members = materialize(
            lookup(multi_block_members, groups, ["cell", "node"])
        )
        cross_block_groups = _join_groups(
            _build_block_pairs(multi_block_members, texts, block_bytes),
            ["cell", "stray_block", "block"],
            minhash,
        )
        edges = edges.union(cross_block_groups.select("group", "joined"))
    return materialize(edges.filter("u != v"))


def _build_block_pairs(
    members: DataFrame, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Split nodes outside the anchor's group into blocks, and pair each with every block in the bucket."""
    is_unmatched = col("group") != col("anchor")
    unmatched_block_count = ceil(F.sum("weight") / block_bytes).alias("stray_blocks")
    members = materialize_with_join_hint(
        lookup(
            members,
            members.filter(is_unmatched).groupBy("cell").agg(unmatched_block_count),
            "cell",
        )
    )
    is_probe = col("probing")
    return (
        lookup(texts, members, "node")
        .withColumn(
            "probing",
            explode(when(is_unmatched, lit([True, False])).otherwise(lit([False]))),
        )
        .withColumn(
            "stray_block",
            explode(
                when(is_probe, _assigned_block_ids("stray_blocks")).otherwise(
                    _all_block_ids("stray_blocks")
                )
            ),
        )
        .withColumn(
            "block",
            explode(
                when(is_probe, _all_block_ids("blocks")).otherwise(
                    _assigned_block_ids("blocks")
                )
            ),
        )
    )


def _assigned_block_ids(block_count_col: str) -> Column:
    return array(pmod(xxhash64("node"), block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(block_count_col) - 1)


def _join_groups(
    members: DataFrame, tile: Sequence[str], minhash: MinHash
) -> DataFrame:
    """Merge near-duplicate groups among rows that share the `tile` key columns.

    Returns `cell, node, group` and the new label in `joined`. The anchor's group keeps its label.
    """

    def merge_tile_groups(table: pa.Table) -> pa.Table:
        groups = table["group"].to_numpy()
        anchor = table["anchor"][0].as_py()
        merged_groups = minhash.join_groups(
            table["text"].combine_chunks(), groups, table["probing"].to_numpy()
        )
        merged_groups[np.isin(merged_groups, merged_groups[groups == anchor])] = anchor
        return table.select(["cell", "node", "group"]).append_column(
            "joined", pa.array(merged_groups)
        )

    tiles = members.select(*tile, "node", "group", "anchor", "probing", "text").groupBy(
        *tile
    )
    return tiles.applyInArrow(
        merge_tile_groups, "cell long, node long, group long, joined long"
    )
