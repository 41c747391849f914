"""URL filtering: manually curated rules first, then a weighted vocabulary."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)

from feedmill.llm.batches import map_texts

ALLOW, BLOCK = "allow", "block"

# Adult, gambling and drug spam terms that rarely appear in a legitimate URL.
STRICT_TERMS = frozenset(
    "camgirl camgirls casino casinos cialis hentai levitra milf porn porno pornography sexcam sportsbook viagra "
    "warez xxx".split()
)

# Terms that are harmless alone, weighted by how strongly they indicate such a site.
SOFT_TERMS = {
    **dict.fromkeys(
        "bets betting erotic escort escorts fetish gambling jackpot keygen nude nudes payday".split(),
        1.5,
    ),
    **dict.fromkeys(
        "ads adult bet cams crack naked pills poker replica roulette sex sexy slots spam".split(),
        1.25,
    ),
    **dict.fromkeys(
        "bonus cheap click dating farm girls loans pharmacy popup track tracker webcam win".split(),
        1.0,
    ),
    **dict.fromkeys("buy cash free hot live online prize videos x".split(), 0.75),
}

_TERM_HITS_TYPE = pa.struct(
    {
        "strict_terms": pa.list_(pa.string()),
        "soft_terms": pa.list_(pa.string()),
        "soft_weight": pa.float64(),
    }
)


class Rule(NamedTuple):
    """A verdict for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Vocabulary:
    """Terms that block a URL: one strict term, or multiple distinct soft terms totalling at least `reject_weight`."""

    strict: frozenset[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    reject_weight: float = 2.0

    def terms_in(self, url: str) -> set[str]:
        """Return the terms that occur as words in the percent-decoded, lowercased URL.

        A term must start and end at a word boundary or next to another such term: `freebets` matches
        two terms, but `essex` and `alphabet` match none.
        """
        text = unquote(url).lower()
        matches = self._automaton.iter(text) if self._automaton else ()
        spans = [(last + 1 - length, last + 1) for last, length in matches]

        def is_word_boundary(position: int) -> bool:
            return position in (0, len(text)) or not (
                text[position - 1].isalpha() and text[position].isalpha()
            )

        # Spans are sorted by end offset, so one pass in each direction finds those reachable from a word boundary.
        left_reachable, right_reachable = set(), set()
        for start, end in spans:
            if start in left_reachable or is_word_boundary(start):
                left_reachable |= {start, end}
        for start, end in reversed(spans):
            if end in right_reachable or is_word_boundary(end):
                right_reachable |= {start, end}
        return {
            text[start:end]
            for start, end in spans
            if start in left_reachable and end in right_reachable
        }

    def hits(self, urls: pa.Array) -> pa.Array:
        """Return `strict_terms, soft_terms, soft_weight` for each URL."""
        results = []
        for terms in map(self.terms_in, urls.to_pylist()):
            soft_terms = sorted(terms - self.strict)
            results.append(
                (
                    sorted(terms & self.strict),
                    soft_terms,
                    sum(self.soft[term] for term in soft_terms),
                )
            )
        return pa.array(results, _TERM_HITS_TYPE)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in {*self.strict, *self.soft}:
            automaton.add_word(term)
        automaton.make_automaton()
        return automaton


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Add `host, path, rule, verdict` and the vocabulary's `hits` for each `url`.

    The host runs from the first `://` to a `/`, `?` or `#`, with ASCII letters lowercased, and the path
    from there to a `?` or `#`. Both are empty for a null URL or one without `://`. The longest
    matching rule sets the verdict, with ties going to the first. If no rule matches, the vocabulary is
    used, so a null or empty URL is allowed. Vocabulary terms must be lowercase. Each row is classified
    independently by its URL alone, including duplicate and very long ones. Existing output columns
    are replaced. Empty input gives empty output.
    """
    vocabulary = vocabulary or Vocabulary()
    host, path = (
        coalesce(regexp_extract("url", "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    hits = map_texts(
        vocabulary.hits,
        "url",
        "strict_terms array<string>, soft_terms array<string>, soft_weight double",
    )
    meets_soft_threshold = (size("hits.soft_terms") > 1) & (
        col("hits.soft_weight") >= vocabulary.reject_weight
    )
    term_verdict = when(
        (size("hits.strict_terms") > 0) | meets_soft_threshold, BLOCK
    ).otherwise(ALLOW)
    return (
        pages.withColumns(
            {
                "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
                "path": path,
            }
        )
        .withColumns({"rule": _longest_matching_rule(rules), "hits": hits})
        .withColumns(
            {
                "rule": col("rule.name"),
                "verdict": coalesce("rule.verdict", term_verdict),
            }
        )
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name string, verdict string>"),
    )
