"""Tests that near-duplicate detection finds the same groups as brute force without comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from feedmill.llm import near_dedup, queries
from feedmill.llm.minhash import MinHash
from feedmill.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCS,
    changed,
    create_docs_df,
    reference_components,
    generate_text,
    shingle_set,
    stored,
    add_conflicting_columns,
)

WORDS = [f"w{n}" for n in range(104)]
NEAR_DUPLICATE_DOCS = [
    # Documents 2 and 3 share 75 and 74 of document 1's 100 shingles, respectively.
    (1, " ".join(WORDS)),
    (2, "\n".join(WORDS[:79]).upper()),
    (3, " ".join(WORDS[26:])),
    (4, "TWO\twords"),
    (5, "É is not lowered"),
    (6, "é is not lowered"),
    (None, changed(generate_text(906), [0])),
    (906, changed(generate_text(906), [59])),
    (7, changed(EDGE_CASE_DOCS[3][1], range(0, 120_000, 100))),
]


def assert_groups_are_exact(result_df, docs: list[tuple]) -> None:
    expected = [
        (doc_id, len(shingle_set(text)), component, doc_id == component)
        for (doc_id, text), component in zip(docs, reference_components(docs))
    ]
    assert_same_rows(
        collect_rows(result_df, "doc_id", "n_shingles", "component_id", "kept"),
        expected,
    )


def generate_variants(count: int, most_changes: int) -> list[tuple]:
    rng = random.Random(1)
    original = generate_text(1, 150)
    return [
        (n, changed(original, rng.sample(range(150), rng.randint(1, most_changes)), n))
        for n in range(count)
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    assert_groups_are_exact(
        queries.near_duplicates(spark, sample_dir),
        stored(sample_dir, "documents", "doc_id", "text"),
    )


@pytest.mark.parametrize(
    "rows", [NEAR_DUPLICATE_DOCS + EDGE_CASE_DOCS, []], ids=["odd", "empty"]
)
def test_handles_similarity_threshold_edge_cases_and_conflicting_columns(spark, rows):
    assert_groups_are_exact(
        group_near_duplicates(add_conflicting_columns(create_docs_df(spark, rows))),
        rows,
    )


def test_splitting_cells_into_blocks_preserves_connected_components(spark):
    docs = generate_variants(200, most_changes=9)
    # Add chains that diverge from the original, where each document is a near duplicate of only its neighbours.
    for start in range(10):
        text = docs[start][1]
        for step in range(8):
            text = changed(text, [step * 18, step * 18 + 6, step * 18 + 12], start)
            docs.append((len(docs), text))
    assert 10 < len(set(reference_components(docs))) < 150
    assert_groups_are_exact(
        group_near_duplicates(create_docs_df(spark, docs), block_bytes=100_000), docs
    )


def test_large_near_duplicate_group_takes_linear_work(spark, monkeypatch):
    original_join_groups = near_dedup._join_groups
    row_counts = []

    def join_groups_spy(members_df, *args):
        row_counts.append(members_df.count())
        return original_join_groups(members_df, *args)

    monkeypatch.setattr(near_dedup, "_join_groups", join_groups_spy)
    groups_df = group_near_duplicates(
        create_docs_df(spark, generate_variants(3_000, most_changes=2)),
        block_bytes=500_000,
    )
    assert set(collect_rows(groups_df, "component_id")) == {(0,)}
    assert sum(row_counts) < 5 * 3_000


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = add_conflicting_columns(
        create_docs_df(spark, NEAR_DUPLICATE_DOCS + EDGE_CASE_DOCS)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    ids = [doc_id for (doc_id,) in collect_rows(deduped_df, "doc_id")]
    assert ids == [
        None,
        None,
        -(2**63),
        1,
        3,
        5,
        6,
        7,
        900,
        901,
        902,
        904,
        905,
        906,
        906,
    ]


def test_minhash_collisions_at_threshold_match_binomial_distribution():
    minhash, texts = MinHash(), []
    for pair in range(2_000):
        words = [f"{pair}{word}" for word in WORDS]
        texts += [" ".join(words), " ".join(words[:79])]
    signatures = minhash.signatures(*minhash.shingles(pa.array(texts)))
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.75 * minhash.coordinates, rel=0.01)
    assert collisions.std() == pytest.approx(
        np.sqrt(0.75 * 0.25 * minhash.coordinates), rel=0.1
    )
    assert collisions.min() >= minhash.min_collisions
