"""Tests for exact deduplication against reference SQL, including data skew, hash collisions and edge cases."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from feedmill.llm import exact_dedup, queries
from feedmill.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from feedmill.scratch import materialize
from tests.comparison import assert_same_table, collect_rows
from tests.llm.made_up import EDGE_CASE_DOCS, create_docs_df, add_conflicting_columns

DUPLICATE_DOCS = [
    (1, "a b"),
    (2, "a\t\tb"),
    (3, "a\x0b\rb"),
    (None, "a  b"),
    (4, "A b"),
    (5, "a\u00a0b"),
]
DUPLICATE_DOCS += [(6, "éé"), (7, "é é")]


def run_reference_sql(docs_df):
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        return connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()


@pytest.fixture
def steps(monkeypatch):
    """Capture the intermediate DataFrames that the operator materializes."""
    captured_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    return captured_dfs


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(queries.read(spark, sample_dir, "documents"))
    assert_same_table(queries.exact_duplicates(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "rows", [DUPLICATE_DOCS + EDGE_CASE_DOCS, []], ids=["odd", "empty"]
)
def test_edge_cases_and_conflicting_columns_match_reference_sql(spark, rows):
    docs_df = add_conflicting_columns(create_docs_df(spark, rows))
    assert_same_table(
        group_exact_duplicates(docs_df).toArrow(), run_reference_sql(docs_df)
    )


def test_skewed_group_is_range_partitioned_without_python_udfs(spark, steps, capsys):
    docs_df = create_docs_df(
        spark,
        [(n, "hot" + " " * (n % 5) if n % 3 else f"text {n}") for n in range(3_000)]
        * 2,
    )
    assert_same_table(
        group_exact_duplicates(docs_df).toArrow(), run_reference_sql(docs_df)
    )
    assert steps[-1].agg(F.max("size")).first()[0] < 400
    steps[-1].explain()
    plan = capsys.readouterr().out
    assert (
        "rangepartitioning" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )


def test_distinguishes_texts_with_same_prefix_and_hash(spark, monkeypatch):
    original_hash = xxhash64
    monkeypatch.setattr(F, "xxhash64", lambda column: original_hash(column) % 2)
    docs_df = create_docs_df(
        spark, [(n, f"{'same beginning ' * 9}{n % 7}") for n in range(2_000)]
    )
    assert_same_table(
        group_exact_duplicates(docs_df).toArrow(), run_reference_sql(docs_df)
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs_df = add_conflicting_columns(
        create_docs_df(spark, DUPLICATE_DOCS + EDGE_CASE_DOCS)
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    ids = [doc_id for (doc_id,) in collect_rows(deduped_df, "doc_id")]
    assert ids == [None, -(2**63), 2, 4, 5, 7, 902, 903, 904, 905, 906, 906]
