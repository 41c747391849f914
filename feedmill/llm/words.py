"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedmill.llm.batches import (
    sizes_to_offsets,
    expand_ranges,
    sum_segments,
    get_utf8_buffers,
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# Kana and Chinese characters, which are written without spaces between words.
_CJK_RANGE = (0x3040, 0xA000)

# Spark regex that matches a word as defined by `split_plain_words`.
PLAIN_WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\u3040-\u9fff]]+|[\p{L}\p{M}\p{N}]"


class Words(NamedTuple):
    """A tokenized batch of texts, where word i is `units[starts[i]:ends[i]]`.

    Text t starts at code unit `text_starts[t]`, and contains the words from `bounds[t]` to `bounds[t + 1]`.
    """

    units: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        """Number of code units in each word."""
        return self.ends - self.starts

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, in eight-byte chunks."""
        padded = np.concatenate([self.units.view(np.uint8), np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        starts = self.starts * self.units.itemsize
        sizes = self.lengths * self.units.itemsize
        hashes = mix(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.view(np.uint64)

        long_word_idx = np.flatnonzero(sizes > 8)
        extra_chunks = (sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_chunks)
        offsets = expand_ranges(np.ones_like(extra_chunks), extra_chunks) * 8
        chunks = (
            uint64_view[starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
        )
        hashes[long_word_idx] += sum_segments(
            mix(chunks + offsets.view(np.uint64) * _GOLDEN_RATIO),
            sizes_to_offsets(extra_chunks),
        )
        return hashes


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split UTF-8 bytes on ASCII whitespace, lowercasing ASCII letters."""
    data, text_offsets = get_utf8_buffers(texts)
    lowercased = data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)
    return _find_word_spans(
        lowercased,
        (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4),
        text_offsets,
        text_offsets,
    )


def split_plain_words(texts: pa.Array) -> Words:
    """Extract runs of letters, marks and digits as lowercase code points; split Chinese and Japanese by character."""
    codepoints, text_offsets = code_points(texts)
    folded = _case_folding_table().take(codepoints)
    cjk_idx = np.flatnonzero(
        folded - np.uint32(_CJK_RANGE[0]) < _CJK_RANGE[1] - _CJK_RANGE[0]
    )
    return _find_word_spans(
        folded,
        folded != 0,
        text_offsets,
        np.concatenate([text_offsets, cjk_idx, cjk_idx + 1]),
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and their start offsets followed by the final end offset."""
    utf32_bytes = str(get_utf8_buffers(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.uint32), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def extend_phrase_hashes(
    phrase_hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    """Extend each phrase's rolling hash by one word; the empty phrase hashes to 0."""
    return phrase_hashes * _GOLDEN_RATIO + next_word_hashes


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _find_word_spans(
    units: np.ndarray,
    in_word: np.ndarray,
    text_offsets: np.ndarray,
    forced_breaks: np.ndarray,
) -> Words:
    continues_word = np.zeros(len(units) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[forced_breaks] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(
        units, starts, ends, np.searchsorted(starts, text_offsets), text_offsets
    )


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table from each code point to its lowercase form, or to 0 for non-word characters."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    # Beyond the fourth Unicode plane there are only tags, variation selectors and private-use characters.
    for codepoint in range(0x40000):
        if unicodedata.category(character := chr(codepoint))[0] in "LMN":
            table[codepoint] = ord(character.lower()[0])
    return table
