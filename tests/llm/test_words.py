"""Tests that batched word splitting, hashing and tokenization match processing each text individually."""

from __future__ import annotations

import json
import re
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm import tokens
from feedmill.llm.batches import slices
from feedmill.llm.tokens import WordEncoder
from feedmill.llm.words import Words, split_plain_words, split_on_whitespace
from tests.llm.made_up import (
    BYTE_BPE,
    WORD_BPE,
    reference_token_ids,
    generate_text,
    tokenizer,
)

TEXT_FRAGMENTS = [
    *"aZ1 .,;:!?'\n\t\r\x0b\x1cé中Σ😀\u0301\u00a0\u2003\u3000\x00\x7f",
    "  ",
    "'s",
    "longerword",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=5
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def decode_words(words: Words, encoding: str) -> list[list[str]]:
    decoded = [
        words.units[start:end].tobytes().decode(encoding)
        for start, end in zip(words.starts, words.ends)
    ]
    return [decoded[start:stop] for start, stop in pairwise(words.bounds)]


def encode_texts(encoder: WordEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["left out", *texts], pa.string())[1:])
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@cache
def encoder_of(name: str) -> WordEncoder:
    return WordEncoder(tokenizer(name).to_str())


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_by_content(texts):
    words = split_on_whitespace(pa.array(texts, pa.string()))
    expected = [
        re.findall(r"[^\x20\x09-\x0d]+", text.encode().lower().decode())
        for text in texts
    ]
    assert decode_words(words, "utf-8") == expected
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_plain_words_fold_case_in_any_script_and_split_chinese():
    words = split_plain_words(pa.array(["“ÉTÉ”—it's 42", "", "中文ok"]))
    assert decode_words(words, "utf-32-le") == [
        ["été", "it", "s", "42"],
        [],
        ["中", "文", "ok"],
    ]


def test_slices_cover_all_items_within_their_limit():
    assert list(slices(np.array([4, 4, 4, 30, 0, 1]), 10)) == [(0, 3), (3, 4), (4, 6)]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    assert encoder_of(name).cuts_words
    assert encode_texts(encoder_of(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 2_000)
    for seed in range(5):
        assert encode_texts(encoder_of(BYTE_BPE), [generate_text(seed)]) == [
            reference_token_ids(BYTE_BPE, generate_text(seed))
        ]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_config = json.loads(tokenizer(BYTE_BPE).to_str())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = WordEncoder(json.dumps(tokenizer_config))
    assert not encoder.cuts_words
    assert encode_texts(encoder, ["One, two."]) == [
        reference_token_ids(BYTE_BPE, " One, two.")
    ]
