"""Benchmark decontamination by approximate word-level matching.

If an item occurs with at most k word edits and is split into k + 1 segments, at least one segment
must match exactly. The scan therefore looks only for exact segment matches, and computes the edit
distance around each hit with Myers' bit-parallel algorithm (JACM, 1999). No match within the maximum
edit distance is missed.

Words are lowercased runs of letters and digits, so punctuation and spacing do not count as edits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    floor,
    octet_length,
    size,
    sort_array,
    transform,
    xxhash64,
)

from feedmill.llm.batches import (
    lists,
    map_texts,
    sizes_to_offsets,
    expand_ranges,
    readable,
    slices,
    sum_segments,
)
from feedmill.llm.words import extend_phrase_hashes, mix, split_plain_words
from feedmill.operators.ordered import total, with_running_aggregates
from feedmill.scratch import materialize

ERROR_RATE = 0.25
MIN_WORDS = 8
BLOCK_BYTES = 8 << 20

_MATCHES_SCHEMA = "array<struct<distance long, item_id long, start long, end long, short_quote boolean>>"
# Longer segments are looked up by a prefix of this length, which still finds every exact match.
_LOOKUP_WORDS = 8
_WINDOW_WORDS_PER_BATCH = 1 << 20


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `leaks`, the `benchmark` items (`item_id, text`) found anywhere in `text`, and a `contaminated` flag.

    An item of n words matches with up to `floor(error_rate * n)` word insertions, deletions or
    substitutions. An item shorter than `min_words` may occur by chance, so it is a leak only if the text
    consists of exactly its words. Exact matches in longer texts are listed in `short_quotes` for the
    caller to review. Entries in both lists are `distance, item_id, start, end` for the item's best match
    (the earliest on ties), with offsets in code points, sorted by ascending distance. The documents are
    scanned once per `block_bytes` of benchmark text, which bounds the broadcast size.

    Null, empty and wordless texts never match, on either side. Benchmark items are deduplicated, and a
    null `item_id` is reported as null. Documents, including duplicates, are checked independently and
    regardless of their other columns. Existing columns with the output names are replaced. An empty
    benchmark flags no documents, and empty input produces empty output.
    """
    flagged = docs.withColumn("leaks", array().cast(_MATCHES_SCHEMA))
    for block_number, index in enumerate(
        _broadcast_indexes(benchmark, error_rate, min_words, block_bytes)
    ):
        flagged = materialize(flagged) if block_number else flagged
        flagged = flagged.withColumn("leaks", concat("leaks", _find_matches(index)))
    leaks, quotes = (
        sort_array(_filter_matches(col("leaks"), short_quote))
        for short_quote in (False, True)
    )
    return flagged.withColumns(
        {"leaks": leaks, "contaminated": size(leaks) > 0, "short_quotes": quotes}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
    reject_short_quotes: bool = False,
) -> DataFrame:
    """Drop rows in which `flag_contaminated` would find a leak, leaving the columns unchanged.

    If `reject_short_quotes` is set, also drop rows that have `short_quotes`.
    """
    for block_number, index in enumerate(
        _broadcast_indexes(benchmark, error_rate, min_words, block_bytes)
    ):
        docs = materialize(docs) if block_number else docs
        matches = _find_matches(index)
        docs = docs.filter(
            size(
                matches
                if reject_short_quotes
                else _filter_matches(matches, short_quote=False)
            )
            == 0
        )
    return docs


class BenchmarkSegmentIndex:
    """An index of benchmark item segments, keyed by the hash of their words."""

    def __init__(
        self, item_ids: pa.Array, texts: pa.Array, error_rate: float, min_words: int
    ) -> None:
        words = split_plain_words(texts)
        self._item_ids = item_ids
        self._words = words.hashes()
        self._bounds = words.bounds
        self._sizes = words.counts
        self._short = self._sizes < min_words
        self._budgets = np.where(
            self._short, 0, (self._sizes * error_rate).astype(np.int64)
        )
        self._item_words = _HashPrefilter(
            mix(self._words + words.owners().view(np.uint64))
        )

        segment_counts = np.where(self._sizes > 0, self._budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(segment_counts)), segment_counts)
        segment_idx = expand_ranges(np.zeros_like(segment_counts), segment_counts)
        offset, end = (
            (segment_idx + step) * self._sizes[item_idx] // segment_counts[item_idx]
            for step in (0, 1)
        )
        prefix_lengths = np.minimum(end - offset, _LOOKUP_WORDS)
        keys = np.zeros(len(item_idx), np.uint64)
        for step in range(_LOOKUP_WORDS):
            in_prefix = prefix_lengths > step
            keys[in_prefix] = extend_phrase_hashes(
                keys[in_prefix],
                self._words[(self._bounds[item_idx] + offset)[in_prefix] + step],
            )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = item_idx[order]
        self._offsets = offset[order]
        self._lengths = set(prefix_lengths.tolist())
        self._pieces = _HashPrefilter(keys)

    def search(self, texts: pa.Array) -> pa.Array:
        """Return a list of `distance, item_id, start, end, short_quote` matches for each text."""
        words = split_plain_words(texts)
        hashes = words.hashes()
        best_matches: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text_idx, item_idx, window_start, stop in self._windows(
            hashes, words.bounds
        ):
            best_distance = best_matches.get(
                (text_idx, item_idx), [self._budgets[item_idx] + 1]
            )[0]
            if best_distance == 0:
                continue
            pattern = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            window = hashes[window_start:stop].tolist()
            distance, end = find_best_match(pattern, window)
            if distance < best_distance:
                _, length = find_best_match(pattern[::-1], window[:end][::-1])
                start = words.starts[window_start + end - length]
                stop = words.ends[window_start + end - 1]
                best_matches[text_idx, item_idx] = (
                    distance,
                    start - words.text_starts[text_idx],
                    stop - words.text_starts[text_idx],
                )

        matches = np.array(
            sorted((*key, *match) for key, match in best_matches.items()), np.int64
        ).reshape(-1, 5)
        text_idx, item_idx, distance, start, end = matches.T
        fields = {
            "distance": distance,
            "item_id": self._item_ids.take(item_idx),
            "start": start,
            "end": end,
        }
        fields["short_quote"] = self._short[item_idx] & (
            words.counts[text_idx] > self._sizes[item_idx]
        )
        return lists(
            pa.record_batch(fields).to_struct_array(),
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        )

    def _hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and segment index of every exact match of a segment's lookup prefix."""
        positions = [np.empty(0, np.int64)]
        segments = [np.empty(0, np.int64)]
        ngram_hashes = np.zeros(len(hashes) + 1, np.uint64)
        for length in range(1, max(self._lengths, default=0) + 1):
            ngram_hashes = extend_phrase_hashes(ngram_hashes[:-1], hashes[length - 1 :])
            if length in self._lengths:
                candidates = np.flatnonzero(self._pieces.may_hold(ngram_hashes))
                start, stop = (
                    np.searchsorted(self._keys, ngram_hashes[candidates], side)
                    for side in ("left", "right")
                )
                positions.append(np.repeat(candidates, stop - start))
                segments.append(expand_ranges(start, stop - start))
        return np.concatenate(positions), np.concatenate(segments)

    def _windows(
        self, hashes: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield `text_idx, item_idx, start, stop` for each window of words that could contain an item."""
        positions, segments = self._hits(hashes)
        text_idx = np.searchsorted(text_offsets, positions, "right") - 1
        item_idx = self._items[segments]
        aligned_start = positions - self._offsets[segments]
        max_edits = self._budgets[item_idx]
        start = np.maximum(aligned_start - max_edits, text_offsets[text_idx])
        stop = np.minimum(
            aligned_start + self._sizes[item_idx] + max_edits,
            text_offsets[text_idx + 1],
        )
        windows = _merge_overlapping_windows(
            np.column_stack([text_idx, item_idx, start, stop])
        )

        # Most hits are just common phrases, so prune windows that contain too few of the item's words.
        for batch_start, batch_stop in slices(
            windows[:, 3] - windows[:, 2], _WINDOW_WORDS_PER_BATCH
        ):
            _, item_idx, start, stop = windows[batch_start:batch_stop].T
            item_word_keys = hashes[expand_ranges(start, stop - start)] + np.repeat(
                item_idx, stop - start
            ).view(np.uint64)
            overlap_counts = sum_segments(
                self._item_words.may_hold(mix(item_word_keys)),
                sizes_to_offsets(stop - start),
            )
            yield from windows[batch_start:batch_stop][
                overlap_counts >= self._sizes[item_idx] - self._budgets[item_idx]
            ].tolist()


def find_best_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to any substring of `text`, and the first such match's end.

    Bit i of the vertical deltas `v_pos` and `v_neg` says whether the distance increases or decreases
    from the first i symbols of the pattern to the first i + 1, so one step of integer arithmetic
    advances a whole column of the edit distance matrix.
    """
    symbol_masks: dict = {}
    for index, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << index
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


class _HashPrefilter:
    """A fast approximate membership filter for hashes, with false positives but no false negatives."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = max(18, (8 * len(hashes)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._seen = np.zeros(1 << bits, bool)
        self._seen[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._seen.take((hashes >> self._shift).view(np.int64))


def _merge_overlapping_windows(windows: np.ndarray) -> np.ndarray:
    """Merge overlapping `text_idx, item_idx, start, stop` rows so no word is compared with an item twice."""
    windows = windows[np.lexsort(windows.T[::-1])]
    is_boundary = np.ones(len(windows) + 1, bool)
    is_boundary[1:-1] = (windows[1:, 1] != windows[:-1, 1]) | (
        windows[1:, 2] >= windows[:-1, 3]
    )
    return np.column_stack([windows[is_boundary[:-1], :3], windows[is_boundary[1:], 3]])


def _broadcast_indexes(
    benchmark: DataFrame, error_rate: float, min_words: int, block_bytes: int
) -> Iterator[Broadcast]:
    """Yield a broadcast `BenchmarkSegmentIndex` per block of items; a block exceeds `block_bytes` by at most one item."""
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    items = benchmark.select(
        col("item_id").cast("long"), readable("text").alias("text")
    ).filter("text != ''")
    preceding_bytes = {"before": total(octet_length("text").cast("long"))}
    items_with_offsets = with_running_aggregates(
        items.distinct(),
        [],
        xxhash64("text") % 64,
        ["text", "item_id"],
        preceding_bytes,
        False,
    )
    blocks = materialize(
        items_with_offsets.withColumn("block", floor(col("before") / block_bytes))
    )
    for (block_number,) in sorted(blocks.select("block").distinct().collect()):
        block = blocks.filter(col("block") == block_number).toArrow()
        item_ids, texts = (block[name].combine_chunks() for name in ("item_id", "text"))
        yield benchmark.sparkSession.sparkContext.broadcast(
            BenchmarkSegmentIndex(item_ids, texts, error_rate, min_words)
        )


def _find_matches(index: Broadcast) -> Column:
    return map_texts(partial(_search_index, index), "text", _MATCHES_SCHEMA)


def _filter_matches(matches: Column, short_quote: bool) -> Column:
    """Select either the short quotes or the leaks from `matches`, as `distance, item_id, start, end`."""
    filtered = F.filter(matches, lambda match: match["short_quote"] == short_quote)
    return transform(filtered, lambda match: match.dropFields("short_quote"))


def _search_index(index: Broadcast, texts: pa.Array) -> pa.Array:
    return index.value.search(texts)
