"""A weakly supervised text quality classifier that needs no manual labels.

Heuristic labelling functions vote on each document or abstain. Expectation-maximisation estimates
their accuracies from how often overlapping votes agree (Dawid and Skene, 1979). The resulting soft
labels train a linear classifier on hashed words and word shapes, which also generalises to texts on
which every labelling function abstains.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from feedmill.llm.batches import (
    byte_lengths,
    map_texts,
    sizes_to_offsets,
    readable,
    slices,
    sum_segments,
    get_utf8_buffers,
)
from feedmill.llm.stop_words import STOP_WORDS
from feedmill.llm.words import Words, extend_phrase_hashes, mix, split_on_whitespace

BAD, ABSTAIN, GOOD = 0, 1, 2

_HASH_BITS = 16
_DOCS_PER_SHARD = 2_000
_BYTES_PER_SHARD = 16 << 20
_SIGNAL_NAMES = "words stop_words letters capitals symbols echoes distinct_pairs word_length sentence_ends".split()

# Byte classes. Non-ASCII bytes are treated as lowercase letters.
_SYMBOL, _SMALL, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SPACE = range(7)


class LabellingFunction(NamedTuple):
    """SQL predicates on a text's signals that label it bad or good; `bad` takes precedence."""

    bad: str
    good: str = "false"


LABELLING_FUNCTIONS = {
    "function_words": LabellingFunction(
        "words >= 20 AND stop_words < 0.05", "stop_words >= 0.15"
    ),
    "letters": LabellingFunction("letters < 0.8", "letters >= 0.92"),
    "symbols": LabellingFunction("symbols > 0.05", "symbols < 0.01"),
    "shouting": LabellingFunction("capitals > 0.3"),
    "stutter": LabellingFunction("echoes > 0.2"),
    "variety": LabellingFunction(
        "words >= 20 AND distinct_pairs < 0.5", "words >= 20 AND distinct_pairs >= 0.8"
    ),
    "word_length": LabellingFunction("word_length < 3 OR word_length > 12"),
    "sentences": LabellingFunction(
        "words >= 40 AND sentence_ends < 0.02", "sentence_ends BETWEEN 0.03 AND 0.3"
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and class-conditional vote probabilities `votes[class, labeller, vote]`."""

    names: tuple[str, ...]
    good_share: float
    votes: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good for each row of votes."""
        log_likelihood_ratio = np.log(self.votes[1] / self.votes[0])[
            np.arange(len(self.names)), votes
        ].sum(axis=1)
        return _sigmoid(
            log_likelihood_ratio + math.log(self.good_share / (1 - self.good_share))
        )

    def accuracies(self) -> dict[str, float]:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        joint = (
            self.votes * np.array([1 - self.good_share, self.good_share])[:, None, None]
        )
        correct = joint[0, :, BAD] + joint[1, :, GOOD]
        incorrect = joint[0, :, GOOD] + joint[1, :, BAD]
        return dict(zip(self.names, (correct / (correct + incorrect)).tolist()))


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the classifier's hashed feature weights, with the intercept last."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score`, the probability that the full `text` is good, and `kept`, true if `score >= threshold`.

        Scores depend only on the text, so duplicates get the same score. Null, empty or blank texts score 0.
        Existing `score` and `kept` columns are overwritten. Empty input returns an empty DataFrame.
        """
        scored = docs.withColumn(
            "score", map_texts(self.probabilities, "text", "double")
        )
        return scored.withColumn("kept", col("score") >= threshold)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the quality score of each text."""
        buckets, values, offsets = _extract_features(texts)
        probs = _sigmoid(
            sum_segments(self.weights[buckets] * values, offsets) + self.weights[-1]
        )
        return pa.array(np.where(np.diff(offsets) > 0, probs, 0.0))


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    sample_docs: int = 16_000,
) -> QualityModel:
    """Fit a quality model using only the `text` column, treating nulls as empty strings.

    The label model is fitted on the votes for all rows. The classifier is trained per shard on a hash-based
    sample of at most `sample_docs` distinct texts, and the shard weights are averaged. A model fitted on
    empty input scores every non-blank text 0.5.
    """
    texts = docs.select(readable("text").alias("text"))
    patterns = sorted(with_votes(texts, labellers).groupBy("votes").count().collect())
    counts = np.array([count for _, count in patterns], float)
    votes = np.array([pattern for pattern, _ in patterns], int).reshape(
        -1, len(labellers)
    )
    label_model = fit_label_model(tuple(labellers), votes, counts)

    def train_shard(rows: pa.Table) -> pa.Table:
        shard_votes = (
            rows["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(labellers))
        )
        weights = _train_logistic_regression(
            rows["text"].combine_chunks(), label_model.posterior(shard_votes)
        )
        return pa.table({"bucket": np.arange(len(weights)), "weight": weights})

    sample = with_votes(_sample_texts(texts, int(counts.sum()), sample_docs), labellers)
    shard_weights = sample.groupBy("shard").applyInArrow(
        train_shard, "bucket long, weight double"
    )
    mean_weights = (
        shard_weights.groupBy("bucket").agg(avg("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(2**_HASH_BITS + 1)
    weights[mean_weights["bucket"].to_numpy()] = mean_weights["weight"].to_numpy()
    return QualityModel(label_model, weights)


def with_votes(
    docs: DataFrame, labellers: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS
) -> DataFrame:
    """Add a `votes` array with `BAD`, `ABSTAIN` or `GOOD` from each labelling function.

    Predicates can reference the word count (`words`), the mean `word_length` in bytes, the fractions of
    word bytes that are `letters`, `capitals` and `symbols`, and the per-word rates of `stop_words`,
    `sentence_ends`, consecutive repeats (`echoes`) and distinct bigrams (`distinct_pairs`).
    """
    signals = map_texts(
        _compute_signals,
        "text",
        f"struct<{', '.join(f'{name} double' for name in _SIGNAL_NAMES)}>",
    )
    votes = array(*map(_labeller_vote, labellers.values())).alias("votes")
    docs_with_signals = docs.drop("votes").select(
        struct("*").alias("row"), signals.alias("signals")
    )
    return docs_with_signals.select("row", "signals.*").select("row.*", votes)


def fit_label_model(
    names: tuple[str, ...], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote patterns, weighted by `counts`.

    The probability of a good document is initialised to 1 and halved for each `BAD` vote.
    """
    one_hot_votes = votes[:, :, None] == np.arange(3)
    p_good = 0.5 ** (votes == BAD).sum(axis=1)
    for _ in range(1000):
        class_counts = np.stack([1 - p_good, p_good]) * counts
        vote_counts = np.tensordot(class_counts, one_hot_votes, 1) + 0.5
        model = LabelModel(
            names,
            (class_counts[1].sum() + 1) / (counts.sum() + 2),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-8):
            break
    return model


def _labeller_vote(labeller: LabellingFunction) -> Column:
    return (
        when(expr(labeller.bad), BAD).when(expr(labeller.good), GOOD).otherwise(ABSTAIN)
    )


def _sample_texts(texts: DataFrame, n_texts: int, max_texts: int) -> DataFrame:
    """Sample at most `max_texts` distinct texts and hash-partition them into shards of bounded size."""
    n_shards = max(1, math.ceil(min(n_texts, max_texts) / _DOCS_PER_SHARD))
    sampled = texts.filter(
        pmod(xxhash64("text"), lit(max(n_texts, 1))) < max_texts
    ).distinct()
    shard_window = Window.partitionBy("shard").orderBy(xxhash64("text"))
    bytes_before = F.sum(octet_length("text")).over(shard_window) - octet_length("text")
    within_limits = (row_number().over(shard_window) <= max_texts // n_shards) & (
        bytes_before < _BYTES_PER_SHARD
    )
    sharded = sampled.withColumn("shard", pmod(F.hash("text"), lit(n_shards)))
    return sharded.withColumn("fits", within_limits).filter("fits").drop("fits")


def _train_logistic_regression(
    texts: pa.Array, targets: np.ndarray, n_steps: int = 120, l2_penalty: float = 1e-5
) -> np.ndarray:
    """Train logistic regression on soft labels using gradient descent with momentum."""
    batches = [
        _extract_features(texts[start:stop])
        for start, stop in slices(byte_lengths(texts))
    ]
    buckets, values = (
        np.concatenate([batch[index] for batch in batches]) for index in (0, 1)
    )
    sizes = np.concatenate([np.diff(batch[2]) for batch in batches])
    offsets = sizes_to_offsets(sizes)
    weights = np.zeros(2**_HASH_BITS + 1)
    velocity = 0.0
    for _ in range(n_steps):
        errors = (
            _sigmoid(sum_segments(weights[buckets] * values, offsets) + weights[-1])
            - targets
        ) / len(targets)
        gradient = np.append(
            np.bincount(buckets, values * np.repeat(errors, sizes), 2**_HASH_BITS),
            errors.sum(),
        )
        # Feature vectors have a squared norm of 3 including the intercept, so a learning rate of 4 is stable.
        velocity = 0.9 * velocity - 4 * (gradient + l2_penalty * weights)
        weights += velocity
    return weights


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return CSR arrays `(buckets, values, offsets)` of square-root frequencies of words and contextual word shapes."""
    words, byte_classes = _words_and_byte_classes(texts)
    hashes = words.hashes()
    word_text_indices = words.owners()
    shapes = np.minimum(words.lengths // 4, 3).astype(np.uint16)
    for positions in (words.starts, (words.starts + words.ends) // 2, words.ends - 1):
        shapes = shapes << 3 | byte_classes[positions]
    context_hashes = mix(
        (
            shapes << 4
            | (_lag_within_text(shapes, words) & 7) << 1
            | _repeats_previous_word(hashes, words)
        ).astype(np.uint64)
    )

    buckets = np.concatenate([hashes, context_hashes]) >> np.uint64(64 - _HASH_BITS)
    keys, counts = np.unique(
        np.tile(word_text_indices, 2) << _HASH_BITS | buckets.view(np.int64),
        return_counts=True,
    )
    row_indices = keys >> _HASH_BITS
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    return (
        keys & (2**_HASH_BITS - 1),
        np.sqrt(counts / words.counts[row_indices]),
        offsets,
    )


def _compute_signals(texts: pa.Array) -> pa.Array:
    words, byte_classes = _words_and_byte_classes(texts)
    hashes = words.hashes()
    n_bytes = sum_segments(words.lengths, words.bounds)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return sum_segments(values, words.bounds) / np.maximum(words.counts, 1)

    def mean_over_bytes(values: np.ndarray) -> np.ndarray:
        return sum_segments(values, words.text_starts) / np.maximum(n_bytes, 1)

    bigrams = extend_phrase_hashes(
        _lag_within_text(hashes, words), hashes
    ) >> np.uint64(24)
    bigrams = np.sort(words.owners().view(np.uint64) << np.uint64(40) | bigrams)
    is_first_occurrence = np.ones(len(bigrams), bool)
    is_first_occurrence[1:] = bigrams[1:] != bigrams[:-1]
    signals = {
        "words": words.counts.astype(float),
        "stop_words": mean_over_words(_stop_word_table()[hashes >> np.uint64(44)]),
        "letters": mean_over_bytes(
            (byte_classes == _SMALL) | (byte_classes == _CAPITAL)
        ),
        "capitals": mean_over_bytes(byte_classes == _CAPITAL),
        "symbols": mean_over_bytes(byte_classes == _SYMBOL),
        "echoes": mean_over_words(_repeats_previous_word(hashes, words)),
        "distinct_pairs": mean_over_words(is_first_occurrence),
        "word_length": mean_over_words(words.lengths),
        "sentence_ends": mean_over_words(byte_classes[words.ends - 1] == _STOP),
    }
    return pa.record_batch(signals).select(_SIGNAL_NAMES).to_struct_array()


def _words_and_byte_classes(texts: pa.Array) -> tuple[Words, np.ndarray]:
    return split_on_whitespace(texts), np.frombuffer(
        get_utf8_buffers(texts)[0].tobytes().translate(_byte_class_table()), np.uint8
    )


def _lag_within_text(values: np.ndarray, words: Words) -> np.ndarray:
    """Return the previous word's value for each word, or 0 for the first word of a text."""
    shifted = np.concatenate([np.zeros(1, values.dtype), values])
    shifted[words.bounds] = 0
    return shifted[:-1]


def _repeats_previous_word(hashes: np.ndarray, words: Words) -> np.ndarray:
    return hashes == _lag_within_text(hashes, words)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@cache
def _byte_class_table() -> bytes:
    def classify_byte(byte: bytes) -> int:
        checks = {
            _SMALL: byte.islower() or not byte.isascii(),
            _CAPITAL: byte.isupper(),
            _DIGIT: byte.isdigit(),
            _STOP: byte in b".!?",
            _PAUSE: byte in b",;:'\"()-",
            _SPACE: byte.isspace(),
        }
        return next(
            (byte_class for byte_class, matches in checks.items() if matches), _SYMBOL
        )

    return bytes(classify_byte(bytes([byte])) for byte in range(256))


@cache
def _stop_word_table() -> np.ndarray:
    """Build a boolean stop word lookup table, indexed by the top 20 bits of a word's hash."""
    table = np.zeros(1 << 20, bool)
    table[
        split_on_whitespace(pa.array(sorted(STOP_WORDS))).hashes() >> np.uint64(44)
    ] = True
    return table
