"""Windowed counts of the event stream, defined once for both batch and streaming."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_size, col, desc, isnotnull, lit

from feedmill.functions.columns import length_or_zero
from feedmill.functions.times import DAY, HOUR, period_start, utc_date
from feedmill.operators.dimensions import LanguageHistory, current_profiles
from feedmill.operators.events import explode_commit_messages
from feedmill.operators.ranking import top_n_per_group
from feedmill.operators.scoring import Scorer

WINDOW_COLUMNS = ("window_start", "window_end", "date")
TOP_N = 10

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Metric:
    """A count per tumbling event-time window and `key`, in the column named by `measure`.

    `weigh` is a row-wise transform that projects events to `event_ts`, a `weight` and either the key or
    the columns `look_up_key` needs to resolve it. A row with weight 0 emits its group without adding to
    the count, and a negative weight retracts an event.
    """

    name: str
    seconds: int
    key: str
    measure: str
    weigh: Transform
    look_up_key: Transform | None = None

    def total(self, weighted: DataFrame) -> DataFrame:
        """Sum weights per window and key, with `window_start`, `window_end` and the UTC `date` of the start."""
        keyed = self.look_up_key(weighted) if self.look_up_key else weighted
        window = F.window("event_ts", f"{self.seconds} seconds")
        is_retracted = (F.sum("weight") == 0) & (F.min("weight") < 0)
        summed = keyed.groupBy(window, self.key).agg(
            F.sum("weight").alias(self.measure), is_retracted.alias("_void")
        )
        return summed.filter("NOT _void").select(
            *window_columns(), self.key, self.measure
        )

    def count(self, events: DataFrame) -> DataFrame:
        """Compute the metric for the given events, with the same schema as `total`."""
        return self.total(self.weigh(events))

    def as_long_form(self, counts: DataFrame) -> DataFrame:
        """Convert counts to the long-format schema shared by all metrics, so they can be unioned."""
        return counts.select(
            lit(self.name).alias("metric"),
            "window_start",
            "window_end",
            col(self.key).alias("group_key"),
            col(self.measure).alias("n"),
        )


def window_columns() -> list[Column]:
    """Flatten Spark's `window` struct into columns."""
    values = (col("window.start"), col("window.end"), utc_date("window.start"))
    return [value.alias(name) for name, value in zip(WINDOW_COLUMNS, values)]


def _events_by(key: str) -> Transform:
    """Build a transform that assigns weight 1 to events with an id, and 0 to the rest."""
    return lambda events: events.selectExpr(
        "event_ts", key, "bigint(id IS NOT NULL) AS weight"
    )


def _commits_by_repo(events: DataFrame) -> DataFrame:
    """Weight each event that has commits by its number of non-null commit messages."""
    pushes = events.select(
        "event_ts", "repo_name", col("commits.message").alias("messages")
    )
    weight = array_size(array_compact("messages"))
    return (
        pushes.filter(length_or_zero("messages") > 0)
        .withColumn("weight", weight)
        .drop("messages")
    )


def _commits_by_message(events: DataFrame) -> DataFrame:
    """Return one row per commit, with weight 1 if it has a message and 0 otherwise."""
    return explode_commit_messages(events, "event_ts").withColumn(
        "weight", isnotnull("message").cast("bigint")
    )


EVENTS_BY_REPO_1H = Metric(
    "events_by_repo_1h", HOUR, "repo_name", "events_count", _events_by("repo_name")
)
TYPES_1H = Metric("types_1h", HOUR, "type", "count", _events_by("type"))
TYPES_24H = Metric("types_24h", DAY, "type", "count", _events_by("type"))
COMMITS_1H = Metric("commits_1h", HOUR, "repo_name", "commits", _commits_by_repo)
# Events carry no time zone, so without profiles a day's events form one group.
UNKNOWN_ZONES_24H = Metric(
    "tz_24h", DAY, "timezone", "count", _events_by("string(NULL) AS timezone")
)


def sentiment_1h(scorer: Scorer) -> Metric:
    """Build the metric that counts commit messages per hour and sentiment label."""
    return Metric(
        "sentiment_1h", HOUR, "sentiment", "count", _commits_by_message, scorer.score
    )


def timezones_24h(profiles: DataFrame) -> Metric:
    """Build the daily event count by the actor's declared time zone, for batches and micro-batches."""
    timezones = (
        current_profiles(profiles)
        .filter("timezone != ''")
        .select("actor_login", "timezone")
    )

    def with_timezone(weighted: DataFrame) -> DataFrame:
        day = period_start("event_ts", DAY).alias("event_ts")
        per_actor = weighted.groupBy(day, "actor_login").agg(
            F.sum("weight").alias("weight")
        )
        return per_actor.join(timezones, "actor_login", "left")

    return Metric(
        "timezones_24h",
        DAY,
        "timezone",
        "count",
        _events_by("actor_login"),
        with_timezone,
    )


def languages_1h(snapshots: DataFrame) -> Metric:
    """Build the hourly commit count by repository language as of event time, for batches and micro-batches."""
    history = LanguageHistory(snapshots)

    def with_language(pushes: DataFrame) -> DataFrame:
        return history.attribute(pushes.filter("event_ts IS NOT NULL AND weight != 0"))

    return Metric(
        "languages_1h",
        HOUR,
        "main_language",
        "commits",
        _commits_by_repo,
        with_language,
    )


def standard_metrics(scorer: Scorer) -> list[Metric]:
    """Return the six metrics that the consumer maintains."""
    return [
        EVENTS_BY_REPO_1H,
        TYPES_1H,
        TYPES_24H,
        COMMITS_1H,
        UNKNOWN_ZONES_24H,
        sentiment_1h(scorer),
    ]


def top_repos_per_hour(counts: DataFrame, places: int = TOP_N) -> DataFrame:
    """Return the top rows of `EVENTS_BY_REPO_1H` for each hour, breaking ties by ascending name."""
    active = counts.filter("repo_name IS NOT NULL AND events_count > 0")
    ranked = top_n_per_group(
        active, ["window_start"], [desc("events_count"), "repo_name"], places
    )
    return ranked.select(*WINDOW_COLUMNS, "place", "repo_name", "events_count")
