"""Simple-8b integer compression (Anh and Moffat, 2010): packs as many values as fit into each 64-bit word.

The low four bits of a word are its *selector*, which determines how many equal-width values the other
60 bits hold, starting from the lowest bits. A value that is negative or needs more than 59 bits, such as
an ignore-index label, is *escaped*: it is split into two single-value words, each with bit 59 set and
32 bits of the value, high half first. Words never span *blocks*, so any range of blocks decodes independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from feedmill.llm.batches import sizes_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCK_VALUES = 1024

_SELECTOR_BITS = 4
_ESCAPE = np.uint64(1 << 59)
_HALF_WORD_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)


class EncodedBlocks(NamedTuple):
    """Encoded words, with the word count and value count of each block."""

    words: np.ndarray
    word_counts: np.ndarray
    value_counts: np.ndarray


def encode(values: np.ndarray, block_size: int = BLOCK_VALUES) -> EncodedBlocks:
    """Greedily pack 64-bit integers into Simple-8b words, vectorised across blocks."""
    value_offsets = np.append(np.arange(0, len(values), block_size), len(values))
    codes, block_offsets = _escape_wide_values(
        values.astype(np.int64).view(np.uint64), value_offsets
    )
    selectors = _best_selectors(codes, block_offsets)

    is_word_start = np.zeros(len(codes), bool)
    positions = block_offsets[:-1]
    block_ends = block_offsets[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        positions, block_ends = (
            positions[positions < block_ends],
            block_ends[positions < block_ends],
        )

    starts = np.flatnonzero(is_word_start)
    word_selectors = selectors[starts]
    words = word_selectors.astype(np.uint64)
    for selector in np.flatnonzero(np.bincount(word_selectors)):
        word_indices = np.flatnonzero(word_selectors == selector)
        base_offsets = starts[word_indices]
        packed = words[word_indices]
        for slot, shift in enumerate(_slot_shifts(selector)):
            packed |= codes[base_offsets + slot] << shift
        words[word_indices] = packed
    return EncodedBlocks(
        words, np.diff(np.searchsorted(starts, block_offsets)), np.diff(value_offsets)
    )


def decode(words: np.ndarray) -> np.ndarray:
    """Decode complete blocks into integers, unpacking all words with the same selector together."""
    selectors = (words & np.uint64(len(COUNTS) - 1)).astype(np.uint8)
    starts = sizes_to_offsets(COUNTS[selectors])
    codes = np.zeros(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        base_offsets = starts[word_indices]
        packed = words[word_indices]
        mask = np.uint64(2 ** int(WIDTHS[selector]) - 1)
        for slot, shift in enumerate(_slot_shifts(selector)):
            codes[base_offsets + slot] = (packed >> shift) & mask

    escaped_indices = np.flatnonzero(codes >= _ESCAPE)
    high_indices = escaped_indices[::2]
    low_indices = escaped_indices[1::2]
    codes[high_indices] = (codes[high_indices] << _HALF_WORD_BITS) | (
        codes[low_indices] & _LOW_HALF_MASK
    )
    return (np.delete(codes, low_indices) if len(low_indices) else codes).view(np.int64)


def _slot_shifts(selector: int) -> np.ndarray:
    n_slots = COUNTS[selector] if WIDTHS[selector] else 0
    return (_SELECTOR_BITS + WIDTHS[selector] * np.arange(n_slots)).astype(np.uint64)


def _escape_wide_values(
    codes: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    wide_indices = np.flatnonzero(codes >= _ESCAPE)
    if not len(wide_indices):
        return codes, block_offsets
    high_halves = _ESCAPE | (codes[wide_indices] >> _HALF_WORD_BITS)
    codes[wide_indices] = _ESCAPE | (codes[wide_indices] & _LOW_HALF_MASK)
    return np.insert(codes, wide_indices, high_halves), block_offsets + np.searchsorted(
        wide_indices, block_offsets
    )


def _best_selectors(codes: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values into a word starting at each position."""
    selectors = np.full(len(codes), len(COUNTS) - 1, np.uint8)
    for count, width in zip(COUNTS[-2::-1], WIDTHS[-2::-1]):
        fits_width = codes < np.uint64(2 ** int(width))
        can_extend_word = fits_width.copy()
        can_extend_word[block_offsets[:-1]] = False
        fits = _rolling_all(can_extend_word[1:], count - 1)
        fits = fits & fits_width[: len(fits)]
        # If a selector fits at a position, so does every selector that holds fewer values.
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _rolling_all(flags: np.ndarray, window_size: int) -> np.ndarray:
    """Return whether all flags in each sliding window are true, computed by repeatedly doubling the window."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        flags = flags[:-step] & flags[step:]
        covered = covered + step
    return flags
