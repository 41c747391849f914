"""Daily digests of the repositories that teams watch.

Many teams watch the busiest repositories, so joining events to watchlists would fan out the
hottest keys. Instead, each repository's events are aggregated once: per day, and cumulatively up to
the start and end of each watch period. A team's counts are differences of those aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, greatest, lower

from feedmill.functions.columns import unpivot_cases, all_not_null
from feedmill.functions.times import utc_date
from feedmill.operators.joins import lookup
from feedmill.operators.ordered import (
    as_of_join,
    highest,
    time_block,
    total,
    with_running_aggregates,
)
from feedmill.schemas import ISSUE, PUSH, RELEASE
from feedmill.scratch import cached, materialize
from feedmill.sinks.totals import RunningTotals
from feedmill.streaming.runner import View

_TYPE_COUNTS = {"pushes": PUSH, "releases": RELEASE, "issues": ISSUE}
_COUNTS = ("events", *_TYPE_COUNTS)
_WATCH_KEY = ("team_id", "repo_name")
# Sentinel end time for open-ended periods, far beyond any four-digit year.
_OPEN_END_TIMESTAMP = "timestamp_seconds(1000000000000)"


class WatchlistDigest(View):
    """Event counts per team, repository and day within watch periods. Repository names are case-insensitive."""

    def __init__(self, spark: SparkSession, output: str, watchlists: DataFrame) -> None:
        self._totals = RunningTotals(
            spark, output, dict.fromkeys(_COUNTS, "sum") | {"last_event_ts": "max"}
        )
        self._periods = materialize(build_watch_periods(watchlists))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the lowercased repository name, type and time of events that have a timestamp."""
        return stream.filter(all_not_null("event_ts")).select(
            lower("repo_name").alias("repo_name"), "type", "event_ts"
        )

    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        """Add the event counts of one micro-batch to the running totals."""
        watched_events = lookup(
            batch_df, self._periods.select("repo_name").distinct(), "repo_name"
        )
        counts_by_ts = watched_events.groupBy(
            "repo_name", utc_date("event_ts").alias("date"), "event_ts"
        ).agg(
            count("*").alias("events"),
            *[
                count_if(col("type") == event_type).alias(name)
                for name, event_type in _TYPE_COUNTS.items()
            ],
            F.max("event_ts").alias("last_event_ts"),
        )
        with cached(counts_by_ts):
            self._totals.add(_build_digest(counts_by_ts, self._periods), batch_id)

    def read(self) -> DataFrame:
        """Return one row per team, repository and day with activity."""
        return self._totals.read()


def build_watch_periods(watchlists: DataFrame) -> DataFrame:
    """Trim watchlist entries into non-overlapping periods for each team and repository."""
    entries = watchlists.groupBy(
        "team_id", lower("repo_name").alias("repo_name"), "added_at"
    ).agg(F.max(coalesce("removed_at", expr(_OPEN_END_TIMESTAMP))).alias("removed_at"))
    running_aggregates = {"covered_until": highest("removed_at")}
    entries = with_running_aggregates(
        entries,
        _WATCH_KEY,
        time_block("added_at"),
        ["added_at"],
        running_aggregates,
        include_current=False,
    )
    trimmed_periods = entries.select(
        *_WATCH_KEY,
        greatest("added_at", "covered_until").alias("added_at"),
        "removed_at",
    )
    return trimmed_periods.filter("added_at < removed_at")


def _build_digest(counts_by_ts: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate event counts per team, repository and day.

    For each period, take full-day totals for every day but the last, add the last day's events before
    the period ends, and subtract the first day's events before it starts.
    """
    aggregations = [
        *[F.sum(name).alias(name) for name in _COUNTS],
        F.max("last_event_ts").alias("last_event_ts"),
    ]
    daily_counts = counts_by_ts.groupBy("repo_name", "date").agg(*aggregations)
    full_day_counts = lookup(periods, daily_counts, "repo_name").filter(
        (col("date") >= utc_date("added_at")) & (col("date") < utc_date("removed_at"))
    )
    period_counts = (
        full_day_counts.unionByName(
            _get_partial_day_adjustments(counts_by_ts, periods),
            allowMissingColumns=True,
        )
        .groupBy(*_WATCH_KEY, "date", "added_at")
        .agg(*aggregations)
    )
    return (
        period_counts.filter("events > 0")
        .groupBy(*_WATCH_KEY, "date")
        .agg(*aggregations)
    )


def _get_partial_day_adjustments(
    counts_by_ts: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return event counts from midnight to each period boundary: positive for the end, negative for the start."""
    boundary_by_sign = {
        -1: {"event_ts": col("added_at")},
        1: {"event_ts": col("removed_at")},
    }
    boundaries = periods.select(
        *_WATCH_KEY, "added_at", unpivot_cases("sign", boundary_by_sign)
    )
    boundaries = boundaries.filter(
        col("event_ts") < expr(_OPEN_END_TIMESTAMP)
    ).withColumn("date", utc_date("event_ts"))
    running_aggregates = {name: total(name) for name in _COUNTS} | {
        "last_event_ts": highest("last_event_ts")
    }
    boundary_counts = as_of_join(
        boundaries,
        counts_by_ts,
        ["repo_name", "date"],
        "event_ts",
        running_aggregates,
        strictly_before=True,
    )
    signed_counts = {name: col(name) * col("sign") for name in _COUNTS}
    return boundary_counts.filter("events > 0").withColumns(signed_counts)
