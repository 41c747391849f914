"""Tests for the toxicity classifier's held-out accuracy and which inputs affect its scores."""

from __future__ import annotations

import random
import zlib
from string import ascii_lowercase

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedmill.llm import queries
from feedmill.llm.toxicity import fit_toxicity, train_dictionaries
from tests.comparison import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCS,
    changed,
    create_docs_df,
    generate_text,
    stored,
    table,
    add_conflicting_columns,
)

# Synthetic insults.
INSULTS = ["grobnik", "zlurp", "quexwit"]


def generate_toxic_text(seed: int) -> str:
    return " ".join(
        f"{generate_text(3 * seed + n, 20)} {INSULTS[(seed + n) % 3]}" for n in range(2)
    )


def generate_toxic_words(count: int, seed: int = 0) -> list[str]:
    """Generate random words to simulate a large toxic vocabulary."""
    rng = random.Random(seed)
    return ["".join(rng.choices(ascii_lowercase, k=9)) for _ in range(count)]


def count_flagged_words(dictionaries, words: list[str]) -> int:
    """Count the words that cause a benign window to be flagged even at the highest threshold."""
    windows = pa.array([f"that is the {word} in it" for word in words])
    return sum(counts[-1] for counts in dictionaries.count_windows(windows).to_pylist())


def create_labels_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, generate_text(n, 20 + n % 100) if n % 5 else generate_toxic_text(n))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (5, 0),
        (6, None),
        (7, 9),
        (900, 0),
        (903, 0),
    ]
    return fit_toxicity(
        add_conflicting_columns(create_docs_df(spark, docs + EDGE_CASE_DOCS)),
        create_labels_df(spark, labels),
    )


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels = dict(stored(large_dir, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    true_pos, false_pos, false_neg = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_pos) > 0.97
        and true_pos / (true_pos + false_neg) > 0.88
    )


def test_held_out_labels_do_not_affect_model(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    held_out_mask = [
        int(zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id in labels["doc_id"].to_pylist()
    ]
    flipped = pa.array(labels["toxic"].to_numpy() ^ held_out_mask, pa.int32())
    pq.write_table(
        labels.drop_columns("toxic").append_column("toxic", flipped),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert queries.toxicity_model(spark, str(tmp_path)) == queries.toxicity_model(
        spark, sample_dir
    )


def test_detects_insults_at_any_position_but_not_inside_other_words(spark, model):
    texts = [
        generate_toxic_text(999).upper(),
        f"{generate_text(1, 2_000)} {generate_toxic_text(998) * 4}",
        generate_toxic_text(997).replace(" zl", " bazl"),
    ]
    texts[2] = texts[2].replace(" gr", " begr").replace(" qu", " maqu")
    scored_df = model.score(create_docs_df(spark, list(enumerate(texts))))
    assert collect_rows(scored_df, "doc_id", "predicted") == [(0, 1), (1, 1), (2, 0)]


def test_held_out_recall_with_large_vocabulary(spark):
    insults = generate_toxic_words(4_000)
    toxic_texts = [
        f"{generate_text(n, 10)} {insult}" for n, insult in enumerate(insults * 3)
    ]
    texts = toxic_texts + [
        generate_text(20_000 + n, 11) for n in range(len(toxic_texts))
    ]
    labels_df = create_labels_df(
        spark, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    fitted_model = fit_toxicity(
        create_docs_df(spark, list(enumerate(texts))), labels_df
    )
    held_out_toxic = [
        f"{generate_text(50_000 + n, 10)} {insult}" for n, insult in enumerate(insults)
    ]
    held_out_benign = [generate_text(60_000 + n, 11) for n in range(len(insults))]
    assert (
        fitted_model.probabilities(pa.array(held_out_toxic)).to_numpy() >= 0.7
    ).mean() > 0.99
    assert (
        fitted_model.probabilities(pa.array(held_out_benign)).to_numpy() >= 0.7
    ).mean() < 0.02
    assert len(fitted_model.dictionaries.toxic) > 32 << 10


def test_dictionaries_flag_every_word_in_very_large_vocabulary(spark):
    insults = [
        stem + suffix
        for stem in generate_toxic_words(400)
        for suffix in generate_toxic_words(300, seed=1)
    ]
    rows = [
        (" ".join(insults[start : start + 300]), 1)
        for start in range(0, len(insults), 300)
    ]
    rows += [(generate_text(n), 0) for n in range(100)]
    dictionaries = train_dictionaries(
        table(spark, rows, text=pa.string(), toxic=pa.int32()), 1 << 20
    )
    assert count_flagged_words(dictionaries, insults) == len(insults)


def test_near_duplicates_count_once_in_training(spark):
    rare_words = generate_toxic_words(40)
    toxic_text = " ".join([*rare_words, generate_toxic_text(500)])
    benign_text = f"{generate_text(501, 80)} {INSULTS[0]}"
    rows = [
        (generate_text(n, 100), 0) if n % 5 else (generate_toxic_text(n), 1)
        for n in range(400)
    ]
    rows += [
        (changed(text, [50], n), label)
        for text, label in [(toxic_text, 1), (benign_text, 0)]
        for n in range(200)
    ]
    dictionaries = train_dictionaries(
        table(spark, rows, text=pa.string(), toxic=pa.int32()), 1 << 20
    )
    assert (
        count_flagged_words(dictionaries, rare_words),
        count_flagged_words(dictionaries, INSULTS[:1]),
    ) == (0, 1)


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    docs_df = add_conflicting_columns(
        create_docs_df(spark, [*EDGE_CASE_DOCS, (None, generate_toxic_text(999))])
    )
    assert collect_rows(model.score(docs_df), "predicted") == [(0,)] * len(
        EDGE_CASE_DOCS
    ) + [(1,)]
    non_toxic_df = model.drop_toxic(docs_df)
    assert non_toxic_df.columns == docs_df.columns and collect_rows(
        non_toxic_df, "score"
    ) == [("extra",)] * len(EDGE_CASE_DOCS)
    assert model.score(create_docs_df(spark, [])).isEmpty()


@pytest.mark.parametrize("labels", [[], [(906, 0)]], ids=["no labels", "one class"])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    docs_df = create_docs_df(spark, EDGE_CASE_DOCS)
    assert fit_toxicity(docs_df, create_labels_df(spark, labels)).drop_toxic(
        docs_df
    ).count() == len(EDGE_CASE_DOCS)
