"""Tests for classifying URLs as allowed or blocked. All URLs are synthetic."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest

from feedmill.llm import queries
from feedmill.llm.urls import SOFT_TERMS, STRICT_TERMS, Vocabulary, classify_urls
from tests.comparison import sort_rows, collect_rows
from tests.llm.made_up import stored, table, add_conflicting_columns

CASES = [
    (
        "HTTP://WWW.Example.COM/en/a?x#y",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://casino.com/EN/", "casino.com", "/EN/", "com/", "allow"),
    ("https://casino.com?u=http://a.net/es/", "casino.com", "", None, "block"),
    ("x://É.net/fr/\n1", "É.net", "/fr/\n1", "net/fr/", "block"),
    ("https://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("https://free.org/free/free", "free.org", "/free/free", None, "allow"),
    ("https://free.org/online", "free.org", "/online", None, "allow"),
    ("https://free.org/#bets", "free.org", "/", None, "block"),
    (
        f"https://a.org/{'a/' * 400_000}xxx",
        "a.org",
        f"/{'a/' * 400_000}xxx",
        None,
        "block",
    ),
    ("cheap-pills.net/es/", "", "", None, "block"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.mark.parametrize(
    "url, terms",
    [
        ("http://essex.org/alphabet/specialist/roads", set()),
        ("http://FreeBets24.org/%63asino", {"free", "bets", "casino"}),
        ("http://freebetting.org/winter", {"free", "betting"}),
        ("http://a.org/casinoé/betse", set()),
    ],
)
def test_terms_match_only_at_word_boundaries(url, terms):
    assert Vocabulary().terms_in(url) == terms
    assert Vocabulary(frozenset(), {}).terms_in(url) == set()


def test_applies_rules_and_terms_with_edge_cases_and_conflicting_columns(spark):
    pages_df = add_conflicting_columns(table(spark, CASES, url=pa.string()))
    assert collect_rows(
        classify_urls(pages_df, queries.URL_RULES),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    ) == sort_rows(CASES)
    assert classify_urls(pages_df.limit(0)).isEmpty()


def test_sample_matches_reference_implementation(spark, sample_dir):
    expected = []
    for page_id, url in stored(sample_dir, "pages", "page_id", "url"):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        host_rules = [
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        words = set(re.findall("[a-z]+", url))
        blocked_by_terms = (
            words & STRICT_TERMS or sum(SOFT_TERMS.get(word, 0) for word in words) >= 2
        )
        verdict = rule.verdict if rule else "block" if blocked_by_terms else "allow"
        expected.append((page_id, host, path, rule and rule.host + rule.path, verdict))
    assert (None, "block") in {row[3:] for row in expected}
    assert collect_rows(
        queries.url_verdicts(spark, sample_dir).drop("terms")
    ) == sort_rows(expected)
