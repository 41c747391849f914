"""Tests that each corpus pipeline stage correctly filters the previous stage's output."""

from __future__ import annotations

import pytest

import corpus_pipeline
from feedmill.llm import queries, rows
from feedmill.scratch import materialize
from tests.comparison import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCS,
    create_docs_df,
    reference_components,
    stored,
    add_conflicting_columns,
)


def test_each_stage_filters_sample_data(spark, sample_dir, monkeypatch):
    stage_dfs = [queries.read(spark, sample_dir, "documents")]
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_dfs.append(materialize(df)) or stage_dfs[-1],
    )
    pieces_df = corpus_pipeline.run(spark, sample_dir)
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    raw, non_toxic, exact_deduped, near_deduped, decontaminated = (
        collect_rows(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    rejected_ids = {doc_id for doc_id, _ in set(raw) - set(non_toxic)}
    outcomes = [
        (doc_id in rejected_ids, toxic)
        for doc_id, toxic in stored(sample_dir, "labels", "doc_id", "toxic")
    ]
    assert (
        outcomes.count((True, 1)) > 2 * outcomes.count((False, 1))
        and outcomes.count((True, 0)) <= 2
    )
    normalized_texts = {"".join(text.split()) for _, text in non_toxic}
    assert sorted("".join(text.split()) for _, text in exact_deduped) == sorted(
        normalized_texts
    )
    assert near_deduped == [
        doc
        for doc, component in zip(exact_deduped, reference_components(exact_deduped))
        if doc[0] == component
    ]
    benchmark_items = stored(sample_dir, "benchmark", "text")
    assert decontaminated == [
        (doc_id, text)
        for doc_id, text in near_deduped
        if not any(item in text for (item,) in benchmark_items)
    ]
    assert (
        len(raw)
        > len(non_toxic)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
    )
    assert collect_rows(pieces_df.select("doc_id").distinct()) == [
        (doc_id,) for doc_id, _ in decontaminated
    ]


@pytest.mark.parametrize(
    "given, left", [(EDGE_CASE_DOCS, 8), ([], 0)], ids=["odd", "empty"]
)
def test_handles_edge_cases_and_conflicting_columns_with_broadcast_disabled(
    spark, sample_dir, configure, monkeypatch, given, left
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(rows, "BROADCAST_ROWS", -1)
    docs_df = add_conflicting_columns(create_docs_df(spark, given))
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, sample_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = filtered_df
    assert (
        pack(spark, docs_df, sample_dir).filter("start = 0").count()
        == docs_df.count()
        == left
    )
