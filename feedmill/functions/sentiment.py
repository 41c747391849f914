"""Lexicon-based sentiment scoring of short texts, based on VADER (Hutto and Gilbert, ICWSM 2014)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    exists,
    get,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    signum,
    sqrt,
    transform,
    when,
)

from feedmill.functions.columns import let

POSITIVE, NEGATIVE, NEUTRAL = LABELS = ("positive", "negative", "neutral")

# Constants from the published method: label threshold, normalisation, and rule weights.
THRESHOLD = 0.05
NORMALISATION_ALPHA = 15
INTENSIFIER_BOOST = 0.293
NEGATION_FACTOR = -0.74
NEGATION_WINDOW = 3
EXCLAMATION_BOOST = 0.292
MAX_EXCLAMATIONS = 4

INTENSIFIERS = ("very", "really", "extremely", "so", "totally")
# "t" is the token left by contractions such as "isn't".
NEGATIONS = ("not", "never", "without", "t")

Valence = Callable[[Column], Column]


def words(text: Column | str) -> Column:
    """Tokenise text into lowercase runs of Unicode letters; null yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\p{L}+"), 0)


def is_negated(tokens: Column, index: Column) -> Column:
    """True if a negation occurs within `NEGATION_WINDOW` tokens before `index`; otherwise false or null."""
    preceding_tokens = [
        get(tokens, index - offset) for offset in range(1, NEGATION_WINDOW + 1)
    ]
    return exists(array(*preceding_tokens), lambda token: token.isin(*NEGATIONS))


def plain_score(text: Column, valence: Valence) -> Column:
    """Sum the token valences and normalise to a score between -1 and 1."""
    return aggregate(
        words(text),
        lit(0.0),
        lambda total, token: total + valence(token),
        _normalise_score,
    )


def rule_score(text: Column, valence: Valence) -> Column:
    """Like `plain_score`, but adjusted for intensifiers, negations and exclamation marks."""

    def sum_valences(tokens: Column) -> Column:
        def adjust_valence(base: Column, index: Column) -> Column:
            is_intensified = get(tokens, index - 1).isin(*INTENSIFIERS)
            boost = when(is_intensified, INTENSIFIER_BOOST).otherwise(0.0)
            factor = when(is_negated(tokens, index), NEGATION_FACTOR).otherwise(1.0)
            return when(base == 0, 0.0).otherwise(
                (base + signum(base) * boost) * factor
            )

        token_scores = transform(transform(tokens, valence), adjust_valence)
        return aggregate(token_scores, lit(0.0), lambda total, score: total + score)

    exclamation_count = least(
        regexp_count(coalesce(text, lit("")), lit("!")), lit(MAX_EXCLAMATIONS)
    )
    # Round so that floating-point error in a sum that should be zero does not trigger the exclamation boost.
    total = F.round(let(words(text), sum_valences), 6)
    return let(
        let(total, lambda s: s + signum(s) * exclamation_count * EXCLAMATION_BOOST),
        _normalise_score,
    )


def label(score: Column) -> Column:
    """Classify a score as positive, negative or neutral; a null score is neutral."""
    return (
        when(score >= THRESHOLD, POSITIVE)
        .when(score <= -THRESHOLD, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def _normalise_score(total: Column) -> Column:
    return total / sqrt(total * total + NORMALISATION_ALPHA)
