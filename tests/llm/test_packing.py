"""Tests that sequence packing places each token exactly once, respects all limits and keeps padding low."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from feedmill.llm import queries
from feedmill.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_sequences,
    pack_examples,
)
from feedmill.llm.tokens import tokenizer_file
from tests.llm.made_up import (
    BYTE_BPE,
    EDGE_CASE_DOCS,
    create_docs_df,
    reference_token_ids,
    generate_text,
    stored,
    table,
    unpack_token_ids,
    add_conflicting_columns,
)


def group_contiguous_pieces(pieces: list, key_col: str, offset_col: str) -> dict:
    """Group pieces by key, asserting that the offsets in each group are contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == sum(
            previous.length for previous in groups[piece[key_col]]
        )
        groups[piece[key_col]].append(piece)
    return groups


@pytest.mark.parametrize("min_gap", [None, 4])
def test_respects_all_limits_and_places_each_token_once(min_gap):
    rng = random.Random(1)
    limits = SequenceLimits(100, 5, 60, min_gap)
    sizes = [rng.choice([1, 7, 30, 60, 100, 350]) for _ in range(500)]
    loss_counts = [rng.randint(0, size) for size in sizes]
    tokens_by_example = defaultdict(list)
    for sequence in pack_sequences(sizes, loss_counts, limits):
        _, _, length, loss_tokens = np.sum(sequence, axis=0)
        assert length <= 100 and 1 <= len(sequence) <= 5 and loss_tokens <= 60
        for piece in sequence:
            loss_mask = [False] * (piece.length - piece.loss_tokens) + [
                True
            ] * piece.loss_tokens
            tokens_by_example[piece.example] += enumerate(loss_mask, piece.start)
            too_large = sizes[piece.example] > 100 or loss_counts[piece.example] > 60
            assert min_gap or too_large or piece.length == sizes[piece.example]
    for example, (size, loss_count) in enumerate(zip(sizes, loss_counts)):
        assert sorted(tokens_by_example[example]) == [
            (position, position >= size - loss_count) for position in range(size)
        ]


def test_packs_examples_with_complementary_loss_token_counts_together():
    # Packing these examples by size alone would need 15 sequences.
    sequences = list(
        pack_sequences([50] * 20, [5] * 10 + [45] * 10, SequenceLimits(100, 8, 50))
    )
    assert [
        sorted(piece.loss_tokens for piece in sequence) for sequence in sequences
    ] == [[5, 45]] * 10


def test_packs_all_sample_documents_with_low_padding(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    pieces_by_doc = group_contiguous_pieces(pieces, "doc_id", "start")
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        ids = np.array([*reference_token_ids(BYTE_BPE, text), 0], "<u4")
        assert sum(piece.length for piece in pieces_by_doc[doc_id]) == len(ids)
        for piece in pieces_by_doc[doc_id]:
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(ids[piece.start :][: piece.length]),
                len(ids),
            )
    sequence_lengths = [
        sum(piece.length for piece in group)
        for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values()
    ]
    assert max(sequence_lengths) <= 1024 and np.mean(sequence_lengths) > 0.99 * 1024


def test_handles_edge_cases_conflicting_columns_and_empty_input(spark):
    pieces = queries.pack_documents(
        add_conflicting_columns(create_docs_df(spark, EDGE_CASE_DOCS))
    ).collect()
    group_contiguous_pieces(pieces, "sequence_id", "offset")
    actual = [
        (repr(piece.doc_id), *token)
        for piece in pieces
        for token in enumerate(unpack_token_ids(piece.ids), piece.start)
    ]
    expected = [
        (repr(doc_id), *token)
        for doc_id, text in EDGE_CASE_DOCS
        for token in enumerate([*reference_token_ids(BYTE_BPE, text), 0])
    ]
    assert sorted(actual) == sorted(expected)
    assert queries.pack_documents(create_docs_df(spark, [])).isEmpty()


def test_instruction_examples_are_not_split_and_prompts_are_masked_from_loss(spark):
    # Synthetic prompts and answers.
    rows = [
        (n, generate_text(n, n % 9) or None, generate_text(-n, 1 + n % 7))
        for n in range(40)
    ]
    examples_df = table(
        spark, rows, doc_id=pa.int64(), question=pa.string(), text=pa.string()
    )
    pieces_df = pack_examples(
        examples_df,
        tokenizer_file(BYTE_BPE),
        SequenceLimits(128, 4, 64),
        end_id=7,
        prompt="question",
    )
    seen_doc_ids = []
    for sequence in assemble_sequences(pieces_df, 128, pad_id=50_256).collect():
        expected = []
        for segment in sequence.segments:
            _, question, answer = rows[segment.doc_id]
            assert segment.loss_tokens == len(reference_token_ids(BYTE_BPE, answer)) + 1
            expected += [
                *reference_token_ids(BYTE_BPE, question),
                *reference_token_ids(BYTE_BPE, answer),
                7,
            ]
            seen_doc_ids.append(segment.doc_id)
        assert unpack_token_ids(sequence.ids) == expected + [50_256] * (
            128 - len(expected)
        )
    assert sorted(seen_doc_ids) == list(range(40))
