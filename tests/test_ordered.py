"""Tests that block-wise operators match a single pass over the whole group."""

from __future__ import annotations

import math
import random
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import shiftright, timestamp_seconds, unix_seconds

from feedmill.operators.dimensions import LanguageHistory
from feedmill.operators.ordered import (
    as_of_join,
    highest,
    consecutive_pairs,
    total,
    with_running_aggregates,
)
from feedmill.operators.quantiles import exact_percentiles
from feedmill.sources.tables import read_table
from tests.comparison import assert_same_rows, sort_rows, collect_rows

KEYS = ["hot", "hot", "hot", "cold", None]


@pytest.fixture(scope="module")
def readings() -> list[tuple]:
    """Return `(key, position, value)` rows with distinct positions."""
    rng = random.Random(3)
    values = [None, None, -4, 0, 1, 9]
    return [
        (rng.choice(KEYS), position, rng.choice(values))
        for position in rng.sample(range(-100, 100), 90)
    ]


@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates(spark, readings, include_current):
    expected = []
    for key, position, value in readings:
        window_values = [
            v
            for k, p, v in readings
            if k == key and p < position + include_current and v is not None
        ]
        expected.append(
            (key, position, value, sum(window_values), max(window_values, default=None))
        )
    df = spark.createDataFrame(readings, "key string, position long, value int")
    aggregates = {"sum": total("value"), "max": highest("value")}
    result_df = with_running_aggregates(
        df,
        ["key"],
        shiftright("position", 3),
        ["position"],
        aggregates,
        include_current,
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_consecutive_pairs_within_and_across_blocks(spark, readings):
    expected = [
        (key, earlier[1], later[1])
        for key, group in groupby(sort_rows(readings), key=lambda row: row[0])
        for earlier, later in pairwise(group)
    ]
    df = spark.createDataFrame(readings * 2, "key string, position long, value int")
    pairs_df = consecutive_pairs(df, ["key"], shiftright("position", 3), ["position"])
    assert_same_rows(
        collect_rows(
            pairs_df.selectExpr("key", "earlier.position AS a", "later.position AS b")
        ),
        expected,
    )


@pytest.mark.parametrize("strictly_before", [False, True])
@pytest.mark.parametrize("look_ahead", [False, True])
def test_as_of_join_at_block_boundaries(spark, strictly_before, look_ahead):
    timestamps = [0, 599, 600, 601, 1200, 90_000]
    history = [("a", ts, 2**i) for i, ts in enumerate(timestamps[1:-1])]
    probes = [(key, ts) for key in "ab" for ts in timestamps]

    def is_match(history_ts: int, probe_ts: int) -> bool:
        return (
            not strictly_before
            if history_ts == probe_ts
            else (history_ts > probe_ts) == look_ahead
        )

    def make_df(rows: list[tuple], *columns: str):
        return spark.createDataFrame(rows, ["key", "ts", *columns]).withColumn(
            "ts", timestamp_seconds("ts")
        )

    expected = [
        (
            key,
            probe_ts,
            sum(
                n
                for history_key, ts, n in history
                if history_key == key and is_match(ts, probe_ts)
            ),
        )
        for key, probe_ts in probes
    ]
    aggregates = {"sum": total("n")}
    joined_df = as_of_join(
        make_df(probes),
        make_df(history, "n"),
        ["key"],
        "ts",
        aggregates,
        strictly_before,
        look_ahead,
    )
    assert_same_rows(
        collect_rows(joined_df.withColumn("ts", unix_seconds("ts"))), expected
    )


def test_exact_percentiles_across_many_blocks(spark):
    rng = random.Random(5)
    groups = {
        "wide": [rng.randint(-50_000, 50_000) for _ in range(301)],
        "tied": [7] * 9 + [5000],
        "lone": [-1],
    }
    percents = {"p1": 1, "p50": 50, "p90": 90, "max": 100}
    df = spark.createDataFrame(
        [(key, n) for key, values in groups.items() for n in values],
        "key string, value long",
    )
    expected = [
        (
            key,
            len(values),
            *[
                sorted(values)[math.ceil(len(values) * percent / 100) - 1]
                for percent in percents.values()
            ],
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        collect_rows(exact_percentiles(df, ["key"], "value", percents)), expected
    )


def test_language_attribution_is_independent_of_short_history_threshold(
    spark, awkward_dir
):
    snapshots_df = read_table(spark, awkward_dir, "repo_snapshots")
    weights_df = read_table(spark, awkward_dir, "repo_events").selectExpr(
        "repo_name", "event_ts", "1L AS weight"
    )

    def compute_totals(short_history: int) -> list[tuple]:
        attributed_df = LanguageHistory(snapshots_df, short_history).attribute(
            weights_df.dropna(subset="event_ts")
        )
        return collect_rows(
            attributed_df.groupBy("main_language", "event_ts").sum("weight")
        )

    assert compute_totals(short_history=2) == compute_totals(short_history=100)
