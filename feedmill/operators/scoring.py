"""Sentiment scoring of commit messages, using a valence lexicon or a custom function."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Mapping
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, crc32, from_json, get, lit, pandas_udf

from feedmill.functions import sentiment
from feedmill.functions.columns import with_pushdown_barrier

# A lexicon is configuration and is embedded in the query plan. A larger table is rejected as the wrong input.
MAX_LEXICON_WORDS = 2_000_000

Formula = Callable[[Column, sentiment.Valence], Column]
# Takes a batch of non-null messages and returns a score between -1 and 1 for each.
ScoreFunction = Callable[[pd.Series], pd.Series]


class Scorer(Protocol):
    """The interface used by every job that needs sentiment scores."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add the `compound` score and the `sentiment` label of each row's `message`."""


class Lexicon:
    """A batch and streaming scorer backed by a `token, valence` table with unique tokens."""

    def __init__(
        self, entries: DataFrame, formula: Formula = sentiment.plain_score
    ) -> None:
        words = entries.select("token", "valence").take(MAX_LEXICON_WORDS + 1)
        if len(words) > MAX_LEXICON_WORDS:
            raise ValueError(f"a lexicon holds at most {MAX_LEXICON_WORDS} words")
        self._formula = formula
        self._valence = _hashed_lookup(words)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `compound` and `sentiment` using only built-in expressions, without a shuffle."""
        compound = with_pushdown_barrier(self._formula(col("message"), self._valence))
        return _with_sentiment_label(df.select("*", compound.alias("compound")))


class CustomScorer:
    """A scorer that runs a Python function, such as one from a rule-based library, as a pandas UDF."""

    def __init__(self, score_fn: ScoreFunction) -> None:
        self._function = score_fn

    def score(self, df: DataFrame) -> DataFrame:
        """Add `compound` and `sentiment`; a null message or score counts as 0."""
        score_fn = self._function

        def score_batch(messages: pd.Series) -> pd.Series:
            scores = pd.Series(0.0, index=messages.index)
            not_null = messages.notna()
            if not_null.any():
                scores[not_null] = pd.Series(score_fn(messages[not_null])).to_numpy(
                    float, na_value=0.0
                )
            return scores

        return _with_sentiment_label(
            df.withColumn("compound", pandas_udf(score_batch, "double")("message"))
        )


def make_phrase_scorer(valences: Mapping[str, float]) -> ScoreFunction:
    """Build a function that scores phrases and emoticons, which a single-word lexicon cannot match."""
    weights = {phrase.lower(): valence for phrase, valence in valences.items()}
    longest_first = "|".join(map(re.escape, sorted(weights, key=len, reverse=True)))
    pattern = re.compile(rf"(?<!\w)(?:{longest_first})(?!\w)")
    alpha = sentiment.NORMALISATION_ALPHA

    def score_messages(messages: pd.Series) -> pd.Series:
        matches = messages.str.lower().str.findall(pattern)
        totals = matches.map(lambda phrases: sum(weights[phrase] for phrase in phrases))
        return totals / (totals**2 + alpha) ** 0.5

    return score_messages


def _with_sentiment_label(scored: DataFrame) -> DataFrame:
    return scored.withColumn("sentiment", sentiment.label(col("compound")))


def _hashed_lookup(entries: list[Row]) -> sentiment.Valence:
    """Build a valence lookup that hashes words into many small maps, since Spark scans a map linearly."""
    buckets: list[dict[str, float]] = [{} for _ in range(len(entries) // 2 + 1)]
    for token, valence in entries:
        buckets[zlib.crc32(token.encode()) % len(buckets)][token] = valence
    hash_table = from_json(lit(json.dumps(buckets)), "array<map<string, double>>")

    def get_valence(word: Column) -> Column:
        bucket = get(
            hash_table, (crc32(word.cast("binary")) % len(buckets)).cast("int")
        )
        return coalesce(bucket[word], lit(0.0))

    return get_valence
