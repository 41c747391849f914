"""Tests that the label model recovers labelling function accuracies and quality scores match held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from feedmill.llm import queries
from feedmill.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LABELLING_FUNCTIONS,
    fit_label_model,
    fit_quality_model,
    with_votes,
)
from tests.comparison import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCS,
    create_docs_df,
    generate_text,
    stored,
    add_conflicting_columns,
)

# Synthetic text corruptions, keyed by the labelling function that should detect them.
TEXT_CORRUPTIONS = {
    "shouting": lambda text: text.upper().replace(" ", "!! "),
    "symbols": lambda text: text.replace(" ", "### "),
    "stutter": lambda text: " ".join(
        word for word in text.split()[:4] for _ in range(15)
    ),
}


def test_accuracies_are_recovered_from_votes_alone():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random(50_000) < 0.7
    votes = np.where(
        is_good[:, None] == (rng.random((50_000, 5)) < accuracies), GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.4] = ABSTAIN
    model = fit_label_model(
        tuple("abcde"), *np.unique(votes, axis=0, return_counts=True)
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > np.mean((votes.mean(axis=1) >= ABSTAIN) == is_good) + 0.02
    )


def test_labelling_functions_detect_their_target_corruptions(spark):
    docs_df = create_docs_df(
        spark,
        list(
            enumerate(
                [
                    generate_text(1),
                    *(
                        corrupt(generate_text(1))
                        for corrupt in TEXT_CORRUPTIONS.values()
                    ),
                ]
            )
        ),
    )
    clean_votes, *corrupted_votes = (
        dict(zip(LABELLING_FUNCTIONS, votes))
        for _, votes in collect_rows(with_votes(docs_df), "doc_id", "votes")
    )
    assert (
        BAD not in clean_votes.values()
        and [votes[name] for name, votes in zip(TEXT_CORRUPTIONS, corrupted_votes)]
        == [BAD] * 3
    )


def test_scores_agree_with_manual_labels(spark, large_dir):
    kept_by_doc = dict(
        collect_rows(queries.quality_scores(spark, large_dir), "doc_id", "kept")
    )
    outcomes = [
        (kept_by_doc[doc_id], quality)
        for doc_id, quality in stored(large_dir, "labels", "doc_id", "quality")
    ]
    assert np.mean([is_kept for is_kept, quality in outcomes if quality]) > 0.97
    assert np.mean([is_kept for is_kept, quality in outcomes if not quality]) < 0.1


def test_handles_edge_cases_and_conflicting_columns(spark):
    corruptions = list(TEXT_CORRUPTIONS.values())
    rows = [
        (n, generate_text(n) if n % 4 else corruptions[n % 3](generate_text(n)))
        for n in range(300)
    ]
    docs_df = add_conflicting_columns(create_docs_df(spark, rows + EDGE_CASE_DOCS))
    scored = fit_quality_model(docs_df, sample_docs=200).score(docs_df).collect()
    assert len(scored) == len(rows) + len(EDGE_CASE_DOCS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert all(row.score == 0 for row in scored if not (row.text or "").strip())
    assert all(
        row.kept == bool(row.doc_id % 4)
        for row in scored
        if row.doc_id in [*range(300), 903, 906]
    )


def test_model_fitted_on_empty_input_returns_neutral_score(spark):
    model = fit_quality_model(create_docs_df(spark, []))
    assert model.score(create_docs_df(spark, [])).isEmpty()
    assert collect_rows(
        model.score(create_docs_df(spark, [(1, "some words")])), "score"
    ) == [(0.5,)]
