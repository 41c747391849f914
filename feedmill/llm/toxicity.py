"""Toxicity classification by compression distance.

Two zstandard dictionaries are trained, one on non-toxic and one on toxic text. Every window of a
text is compressed with both. A window is a *strong match* if the toxic dictionary saves at least a
threshold number of bytes, and a *weak match* if it saves at least half as many. The threshold, and
the mapping from match counts to a probability, are calibrated on labelled data.

Toxic text consists mostly of non-toxic words, so dictionaries trained on whole texts differ mainly
by noise. Two steps make the difference in compressed size meaningful:

- The toxic dictionary is the non-toxic dictionary plus all discriminative toxic words, so a
  non-toxic window compresses equally well with both.
- Before compression each character is encoded as a hash of the word prefix ending at it, so that
  only word prefixes match, and never an offensive substring inside a harmless word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from feedmill.llm.batches import (
    lists,
    map_texts,
    sizes_to_offsets,
    expand_ranges,
    readable,
    sum_segments,
)
from feedmill.llm.near_dedup import group_near_duplicates
from feedmill.llm.rows import materialize_with_join_hint
from feedmill.llm.words import PLAIN_WORD_PATTERN, split_plain_words
from feedmill.operators.joins import lookup
from feedmill.scratch import materialize, materialize_with_aggregate

REJECT_THRESHOLD = 0.7
WINDOW_WORDS = 16

# Candidate thresholds for calibration, in bytes saved per window.
_THRESHOLDS = range(1, 13)
# Size of the dictionary that zstandard trains on non-toxic text. Word lists are not subject to this limit.
_DICTIONARY_BYTES = 32 << 10
# Lower levels do not search for the longest match, which adds noise to the compressed sizes.
_COMPRESSION_LEVEL = 5
# Terminator units appended to each word, so that a whole-word match saves more than a prefix match.
_WORD_END = 3
# zstandard stores a block uncompressed unless it shrinks by a few bytes; this padding ensures that it does.
_TAIL = bytes(24)

# A word is *discriminative* if one of its stems (a prefix in this length range, or the whole word) meets
# these minimums for frequency in toxic texts, lift over non-toxic texts, and attributed credit.
_SHORTEST_STEM, _LONGEST_STEM = 3, 12
_MIN_USES, _MIN_LIFT, _MIN_CREDIT = 3, 20, 0.3
# Sums of weights are rounded, so that a group's weights add up to one regardless of summation order.
_WEIGHT_DIGITS = 6
# A sentinel letter that continues no real word. It prevents a prefix from being encoded as a whole word.
_TRUNCATION_MARKER = "\u01c3"


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the non-toxic and toxic dictionaries."""

    ordinary: bytes
    toxic: bytes

    def count_windows(self, texts: pa.Array) -> pa.Array:
        """Return each text's window count, followed by the counts of windows that save at least 1, 2, ... bytes."""
        windows, offsets = _windows(texts)
        padded = [window + _TAIL for window in windows]
        non_toxic_sizes, toxic_sizes = (
            np.fromiter(map(len, map(compressor.compress, padded)), np.int64)
            for compressor in _build_compressors(self)
        )
        counts = np.column_stack(
            [
                np.diff(offsets),
                *(
                    sum_segments(non_toxic_sizes - toxic_sizes >= n, offsets)
                    for n in _THRESHOLDS
                ),
            ]
        )
        return lists(counts.ravel(), np.arange(len(texts) + 1) * counts.shape[1])

    def window_counts(self, text: Column | str) -> Column:
        """Apply `count_windows` to a text column."""
        return map_texts(self.count_windows, text, "array<long>")


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries, the strong-match threshold in bytes, and logistic regression weights for `_build_features`."""

    dictionaries: CompressionDictionaries
    threshold: int
    weights: tuple[float, ...]

    def score(
        self, docs: DataFrame, reject_threshold: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Add `score`, the probability that the whole `text` is toxic, and `predicted`, 1 or 0.

        The score depends only on the text, so duplicates score the same. Existing output columns are replaced.
        A null, empty or wordless text has no windows, and scores like a very short text with no matching
        window. A score equal to `reject_threshold` is predicted as toxic. Empty input gives empty output.
        """
        scored = docs.withColumn(
            "score", map_texts(self.probabilities, "text", "double")
        )
        return scored.withColumn(
            "predicted", (col("score") >= reject_threshold).cast("int")
        )

    def drop_toxic(
        self, docs: DataFrame, reject_threshold: float = REJECT_THRESHOLD
    ) -> DataFrame:
        """Filter out the rows that `score` predicts as toxic, leaving the columns unchanged."""
        return docs.filter(
            map_texts(self.probabilities, "text", "double") < reject_threshold
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        counts = (
            self.dictionaries.count_windows(texts)
            .values.to_numpy()
            .reshape(len(texts), len(_THRESHOLDS) + 1)
        )
        return pa.array(
            _sigmoid(
                _build_features(counts[:, _feature_count_indices(self.threshold)])
                @ self.weights
            )
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_bytes: int = 1 << 20
) -> ToxicityModel:
    """Fit a model on the `doc_id, text` rows labelled 0 or 1 in `labels` (`doc_id, toxic`).

    Word statistics and calibration use every labelled row, and the statistics weight each group of near
    duplicates as one text; zstandard's trainer gets at most `sample_bytes` of non-toxic text. Null ids
    and labels are dropped, and conflicting labels for an id resolve to 1. Without toxic examples
    nothing is rejected, and without any labels every text scores 0.5.
    """
    valid_labels = labels.filter(
        isnotnull("doc_id") & col("toxic").try_cast("int").isin(0, 1)
    )
    doc_labels = materialize_with_join_hint(
        valid_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("int")).alias("toxic")
        )
    )
    labelled = (
        docs.select("doc_id", readable("text").alias("text"))
        .join(doc_labels, "doc_id")
        .drop("doc_id")
    )
    dictionaries = train_dictionaries(labelled.distinct(), sample_bytes)

    window_counts = labelled.select(
        "toxic", dictionaries.window_counts("text").alias("counts")
    )
    counts_by_threshold = array(
        *[
            array(*[col("counts")[n] for n in _feature_count_indices(threshold)])
            for threshold in _THRESHOLDS
        ]
    )
    quantized = window_counts.withColumn(
        "counts", transform("counts", _quantize_count)
    ).select("toxic", posexplode(counts_by_threshold))
    histogram = quantized.groupBy("pos", "toxic", "col").count().collect()
    histogram = np.array(
        sorted(
            (_THRESHOLDS[pos], toxic, doc_count, *counts)
            for pos, toxic, counts, doc_count in histogram
        )
    )
    fits = {
        threshold: calibrate(histogram.reshape(-1, 6), threshold)
        for threshold in _THRESHOLDS
    }
    best_threshold = min(fits, key=lambda threshold: fits[threshold][1])
    return ToxicityModel(
        dictionaries, best_threshold, tuple(fits[best_threshold][0].tolist())
    )


def train_dictionaries(
    labelled: DataFrame, sample_bytes: int
) -> CompressionDictionaries:
    """Train both dictionaries on distinct `text, toxic` rows.

    The non-toxic dictionary also includes the prefixes that non-toxic words share with discriminative
    ones, so that those prefixes save no bytes. Neither word list is truncated, regardless of its size.
    """
    labelled = _weight_near_duplicates(
        materialize(labelled.withColumn("doc_id", monotonically_increasing_id()))
    )
    word_table = _find_discriminative_words(labelled).toArrow().sort_by("word")
    toxic_words, harmless_prefixes = (
        word_table[name].unique() for name in ("word", "beginning")
    )
    non_toxic_sample = _sample_texts(
        labelled.filter("toxic = 0 AND leads"), sample_bytes
    )
    return CompressionDictionaries(
        _train_dictionary_content(non_toxic_sample)
        + _build_word_dictionary(harmless_prefixes),
        _build_word_dictionary(toxic_words),
    )


def calibrate(
    histogram: np.ndarray, threshold: int, l2_penalty: float = 0.05
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression for one threshold by Newton's method, and return its weights and log loss.

    Each histogram row holds a threshold, a label, a document count, and the window counts at `_feature_count_indices`.
    """
    histogram = histogram[histogram[:, 0] == threshold]
    labels = histogram[:, 1]
    doc_counts = histogram[:, 2]
    features = _build_features(histogram[:, 3:])
    weights = np.zeros(features.shape[1])
    for _ in range(60):
        probs = _sigmoid(features @ weights)
        hessian = (
            features.T * (doc_counts * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (doc_counts * (labels - probs)) - l2_penalty * weights
        )
        weights += step / max(1, np.abs(step).max())
    return weights, float(
        doc_counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
    )


def _feature_count_indices(threshold: int) -> list[int]:
    """Return the indices of the total, weak-match and strong-match counts in the `count_windows` output."""
    return [0, (threshold + 1) // 2, threshold]


def _build_features(counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(counts)), np.log1p(np.maximum(counts, [1, 0, 0]))]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _quantize_count(count: Column) -> Column:
    """Round a count to a log scale with four levels per doubling, to bound the calibration histogram's size."""
    return F.pow(lit(2), F.round(4 * log2(count + 1)) / 4) - 1


def _sample_texts(texts: DataFrame, max_bytes: int) -> pa.Array:
    """Sample whole texts by hash, up to a total of `max_bytes`."""
    size = octet_length("text")
    text_hash = xxhash64("text")
    eligible = texts.filter(size <= max_bytes // 4)
    sampled = eligible.filter(
        pmod(text_hash, lit(eligible.agg(F.sum(size)).first()[0] or 1)) < 2 * max_bytes
    )
    with_running_total = sampled.withColumn(
        "so_far", F.sum(size).over(Window.partitionBy("toxic").orderBy(text_hash))
    )
    return (
        with_running_total.filter(col("so_far") <= max_bytes)
        .toArrow()
        .sort_by("so_far")["text"]
        .combine_chunks()
    )


def _weight_near_duplicates(labelled: DataFrame) -> DataFrame:
    """Split a `weight` of one among near duplicates with the same label, and flag their representative in `leads`."""
    group_keys = ["component_id", "toxic"]
    members = group_near_duplicates(labelled).join(
        labelled.select("doc_id", "toxic"), "doc_id"
    )
    members = materialize(members.select("doc_id", "text_hash", *group_keys))
    group_weights = members.groupBy(*group_keys).agg(
        (1 / F.count("*")).alias("weight"), F.min("text_hash").alias("leader")
    )
    duplicates = lookup(members, group_weights.filter("weight < 1"), group_keys)
    duplicates = materialize_with_join_hint(
        duplicates.selectExpr("doc_id", "weight", "text_hash = leader AS leads")
    )
    return labelled.join(duplicates, "doc_id", "left").fillna(
        {"weight": 1.0, "leads": True}
    )


def _find_discriminative_words(labelled: DataFrame) -> DataFrame:
    """Return each discriminative `word` in the weighted texts, with its longest harmless prefix as `beginning`."""
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(PLAIN_WORD_PATTERN), 0)
    )
    doc_words = labelled.select("toxic", "doc_id", "weight", words.alias("words"))
    doc_words = doc_words.select(
        "toxic", "doc_id", "weight", explode("words").alias("word")
    )
    word_counts = doc_words.groupBy("word").agg(
        expr("sum(weight * toxic) AS toxic"),
        expr("sum(weight * (1 - toxic)) AS ordinary"),
    )
    word_counts, totals = materialize_with_aggregate(
        word_counts, array(F.sum("toxic"), F.sum("ordinary"))
    )
    toxic_total, non_toxic_total = (float(total or 0) for total in totals)

    terminated_word = concat("word", lit(" "))
    stems = [
        substring(terminated_word, 1, length)
        for length in range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    ]
    word_stems = word_counts.withColumn(
        "stem", explode(array_distinct(array(*stems, terminated_word)))
    )
    is_harmless = (
        F.sum("toxic") * non_toxic_total <= _MIN_LIFT * F.sum("ordinary") * toxic_total
    ).alias("harmless")
    stem_stats = word_stems.groupBy("stem").agg(
        F.sum("toxic").alias("uses"), is_harmless
    )
    stem_stats = stem_stats.filter("uses > 0").filter(
        col("harmless") | (F.round("uses", _WEIGHT_DIGITS) >= _MIN_USES)
    )
    shortest_discriminative = F.min(
        when(~col("harmless"), struct("stem", "uses"))
    ).alias("telling")
    longest_harmless = F.max(when(col("harmless"), col("stem")))
    candidates = materialize(
        lookup(word_stems.filter("toxic > 0"), stem_stats, "stem")
        .groupBy("word")
        .agg(
            shortest_discriminative,
            concat_ws("", longest_harmless, lit(_TRUNCATION_MARKER)).alias("beginning"),
        )
        .filter(isnotnull("telling"))
        .select("word", "beginning", "telling.*")
    )

    # Split each text's weight among its stems by frequency, so rare words next to a common insult get little credit.
    doc_stems = lookup(doc_words.filter("toxic = 1"), candidates, "word").groupBy(
        "doc_id", "weight"
    )
    doc_stems = doc_stems.agg(collect_set(struct("stem", "uses")).alias("stems"))
    shares = doc_stems.withColumn(
        "all_uses", expr("aggregate(stems.uses, 0D, (sum, uses) -> sum + uses)")
    )
    shares = shares.select(inline("stems"), "weight", "all_uses")
    stem_credits = shares.groupBy("stem").agg(
        expr("sum(weight * uses / all_uses) AS credit")
    )
    discriminative = lookup(
        candidates,
        stem_credits.filter(F.round("credit", _WEIGHT_DIGITS) >= _MIN_CREDIT),
        "stem",
    )
    return discriminative.select("word", "beginning")


def _build_word_dictionary(words: pa.Array) -> bytes:
    """Build dictionary content that contains all the given words."""
    return b"".join(_windows(words)[0])


def _train_dictionary_content(texts: pa.Array) -> bytes:
    """Return all the encoded texts if they fit in the dictionary, else train a zstandard dictionary on them."""
    samples, _ = _windows(texts)
    if sum(map(len, samples)) <= _DICTIONARY_BYTES:
        return b"".join(samples)
    # Split into chunks: the trainer needs many samples, and a single huge word would give only one.
    samples = [
        sample[offset : offset + 512]
        for sample in samples
        for offset in range(0, len(sample), 512)
    ]
    return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=64, d=6).as_bytes()


def _build_compressors(
    dictionaries: CompressionDictionaries,
) -> list[zstandard.ZstdCompressor]:
    """Build the non-toxic and toxic compressors, in that order."""
    params, zstd_dicts = _prepare_dictionaries(dictionaries)
    return [
        zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        for dictionary in zstd_dicts
    ]


@lru_cache(maxsize=1)
def _prepare_dictionaries(
    dictionaries: CompressionDictionaries,
) -> tuple[zstandard.ZstdCompressionParameters, list[zstandard.ZstdCompressionDict]]:
    """Load both dictionaries as raw content with the same parameters; entropy tables would distort the comparison."""
    contents = [
        _TAIL + dictionaries.ordinary,
        _TAIL + dictionaries.toxic + dictionaries.ordinary,
    ]
    params = _compression_parameters(len(contents[1]))
    zstd_dicts = [
        zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
        for content in contents
    ]
    for dictionary in zstd_dicts:
        dictionary.precompute_compress(compression_params=params)
    return params, zstd_dicts


def _compression_parameters(content_bytes: int) -> zstandard.ZstdCompressionParameters:
    """Size the match window and tables to the content, since zstandard cannot match content that does not fit."""
    bits = max(content_bytes, 3 * _DICTIONARY_BYTES).bit_length()
    size_params = {"window_log": bits, "chain_log": bits, "hash_log": bits + 1}
    return zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        min_match=6,
        source_size=512,
        dict_size=3 * _DICTIONARY_BYTES,
        **size_params,
    )


def _windows(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return prefix-hashed windows of up to `WINDOW_WORDS` words, and the offset of each text's first window."""
    words = split_plain_words(texts)
    sizes = words.lengths + _WORD_END
    starts = sizes_to_offsets(sizes)
    pos_in_word = np.arange(starts[-1], dtype=np.uint32) - np.repeat(
        starts[:-1].astype(np.uint32), sizes
    )
    units = np.zeros(starts[-1], np.uint32)
    units[pos_in_word < np.repeat(words.lengths.astype(np.uint32), sizes)] = (
        words.units[words.units != 0]
    )

    # Replace each unit with the cumulative sum of 16-bit (character, position) hashes within its word.
    units = (units + (pos_in_word << 21) + 1) * np.uint32(0x9E3779B1)
    units = ((units ^ (units >> 15)) * np.uint32(0x85EBCA77) >> 16).astype(np.uint16)
    prefix_sums = np.cumsum(units, dtype=np.uint16)
    encoded = (
        (prefix_sums - np.repeat((prefix_sums - units)[starts[:-1]], sizes))
        .astype("<u2")
        .tobytes()
    )

    window_counts = -(-words.counts // WINDOW_WORDS)
    first_words = np.repeat(
        words.bounds[:-1], window_counts
    ) + WINDOW_WORDS * expand_ranges(np.zeros_like(window_counts), window_counts)
    byte_offsets = (2 * starts[np.append(first_words, len(sizes))]).tolist()
    return [
        encoded[start:stop] for start, stop in pairwise(byte_offsets)
    ], sizes_to_offsets(window_counts)
