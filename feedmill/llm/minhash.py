"""Shingling, MinHash signatures and near-duplicate clustering for a bounded batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from feedmill.llm.batches import (
    byte_lengths,
    lists,
    sizes_to_offsets,
    expand_ranges,
    slices,
    sum_segments,
)
from feedmill.llm.words import extend_phrase_hashes, mix, split_on_whitespace

SKETCH_SCHEMA = "struct<n_shingles long, fingerprint binary, signature array<long>>"

# Wide enough that accidental hash collisions affect few coordinates, even with 100 billion documents.
_VALUE_BITS = np.uint64(40)
_PRODUCTS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """Detect near duplicates: texts whose shingle sets have a Jaccard similarity of at least `percent`%.

    Each shingle has `shingle_words` words, and each signature has `coordinates` values. The false
    negative rate is at most `miss_rate` for pairs at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 96
    miss_rate: float = 1e-5

    @cached_property
    def min_collisions(self) -> int:
        """The minimum number of matching signature coordinates required to compare two shingle sets."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
        shingles, offsets = self.shingles(texts)
        sizes = np.diff(offsets)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        signatures = lists(
            self.signatures(shingles, offsets).ravel(),
            sizes_to_offsets(self.coordinates * (sizes > 0)),
        )
        fields = {
            "n_shingles": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "signature": signatures,
        }
        return pa.record_batch(fields).to_struct_array()

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and the offsets delimiting the texts.

        A non-blank text with fewer than `shingle_words` words yields a single shingle of all its words.
        """
        words = split_on_whitespace(texts)
        word_hashes = words.hashes()
        widths = np.minimum(words.counts, self.shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        shingle_starts = expand_ranges(words.bounds[:-1], counts)
        shingle_widths = np.repeat(widths, counts)
        offsets = sizes_to_offsets(counts)
        shingles = np.zeros(len(shingle_starts), np.uint64)
        for position in range(self.shingle_words):
            shingles = np.where(
                position < shingle_widths,
                extend_phrase_hashes(
                    shingles, word_hashes.take(shingle_starts + position, mode="clip")
                ),
                shingles,
            )

        shingles = mix(shingles)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        return shingles[is_first[:-1]], sizes_to_offsets(
            sum_segments(is_first[:-1], offsets)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature per non-empty set. Each entry packs a coordinate index and its minimum hash."""
        starts = offsets[:-1][np.diff(offsets) > 0]
        coordinate_ids = np.arange(self.coordinates, dtype=np.uint64)[:, None]
        multipliers = mix(coordinate_ids + np.uint64(1)) | np.uint64(1)
        batch_size = max(1, _PRODUCTS_PER_BATCH // max(1, len(shingles)))
        min_hashes = [
            np.minimum.reduceat(
                multipliers[batch_start : batch_start + batch_size] * shingles,
                starts,
                axis=1,
            )
            for batch_start in range(0, self.coordinates, batch_size)
        ]
        values = np.concatenate(min_hashes) & (
            (np.uint64(1) << _VALUE_BITS) - np.uint64(1)
        )
        return np.ascontiguousarray((coordinate_ids << _VALUE_BITS | values).T).view(
            np.int64
        )

    def join_groups(
        self, texts: pa.Array, groups: np.ndarray, is_probe: np.ndarray
    ) -> np.ndarray:
        """Merge each probe text's group with those of its near duplicates and return the new group labels.

        A near duplicate shares at least `min_collisions` posting lists with the probe, so it must appear in
        the probe's *prefix*: all but its `min_collisions - 1` longest lists. Only the prefix lists are merged;
        the longer ones are checked just for the resulting candidates (Li, Lu and Lu, ICDE 2008).
        Members of the probe's own group are skipped, so one probe resolves a whole group of duplicates.
        """
        shingles, offsets, signatures = self._sets_and_signatures(texts)
        sizes, groups = np.diff(offsets), groups.copy()
        _, list_ids, list_sizes = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        list_ids = list_ids.reshape(signatures.shape)
        postings = np.argsort(list_ids, axis=None) // self.coordinates
        list_offsets = sizes_to_offsets(list_sizes)
        vocabulary, shingles = np.unique(shingles, return_inverse=True)
        in_probe = np.zeros(len(vocabulary), bool)
        is_pending = np.ones(len(groups), bool)

        for probe in np.flatnonzero(is_probe):
            is_pending[probe] = False
            passes_size_filter = 100 * np.minimum(
                sizes, sizes[probe]
            ) >= self.percent * np.maximum(sizes, sizes[probe])
            is_eligible = is_pending & passes_size_filter & (groups != groups[probe])
            if not is_eligible.any():
                continue
            list_order = np.argsort(list_sizes[list_ids[probe]])
            prefix, suffix = np.split(
                list_order, [self.coordinates - self.min_collisions + 1]
            )
            prefix_postings = postings[
                expand_ranges(
                    list_offsets[list_ids[probe, prefix]],
                    list_sizes[list_ids[probe, prefix]],
                )
            ]
            collisions = np.bincount(prefix_postings, minlength=len(groups))
            candidates = np.flatnonzero(is_eligible & (collisions > 0))
            collisions = collisions[candidates] + (
                signatures[candidates][:, suffix] == signatures[probe, suffix]
            ).sum(axis=1)
            candidates = candidates[collisions >= self.min_collisions]

            probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_shingles] = True
            intersection_sizes = sum_segments(
                in_probe[
                    shingles[expand_ranges(offsets[candidates], sizes[candidates])]
                ],
                sizes_to_offsets(sizes[candidates]),
            )
            in_probe[probe_shingles] = False
            matches = candidates[
                100 * intersection_sizes
                >= self.percent
                * (sizes[candidates] + sizes[probe] - intersection_sizes)
            ]
            groups[np.isin(groups, groups[matches])] = groups[probe]
        return groups

    def _sets_and_signatures(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        batches = [
            self.shingles(texts[start:stop])
            for start, stop in slices(byte_lengths(texts))
        ]
        return (
            np.concatenate([shingles for shingles, _ in batches]),
            sizes_to_offsets(
                np.concatenate([np.diff(offsets) for _, offsets in batches])
            ),
            np.concatenate([self.signatures(*batch) for batch in batches]),
        )
