"""Materialized views of repository and developer activity, updated when late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from feedmill.functions.columns import all_not_null
from feedmill.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    period_index,
    seconds_between,
    utc_date,
)
from feedmill.operators.events import commit_count
from feedmill.operators.joins import lookup
from feedmill.operators.ordered import as_of_join, lowest
from feedmill.schemas import FORK, PULL_REQUEST, STAR
from feedmill.scratch import cached
from feedmill.sinks.rewrites import ScanBounds, add_rows, replace_rows
from feedmill.sinks.table import FILE_COLUMN, Table
from feedmill.sinks.totals import DerivedTable, RunningTotals
from feedmill.streaming.runner import View

SESSION_GAP_SECONDS = 30 * MINUTE
PULL_REQUEST_WAIT_SECONDS = DAY


class RepoTotals(View):
    """Running totals with one row per repository.

    Files are range-partitioned by repository name, so the file count scales with the table size.
    A batch rewrites only the files that contain its repositories.
    """

    _COUNTS = ("events", "stars", "forks", "commits")

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._table = Table(spark, output, partition_by=None)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Map each event to a single-event row in the totals schema."""
        return stream.filter(all_not_null("repo_name", "event_ts")).select(
            "repo_name",
            lit(1).alias("events"),
            col("type").eqNullSafe(STAR).cast("int").alias("stars"),
            col("type").eqNullSafe(FORK).cast("int").alias("forks"),
            commit_count().alias("commits"),
            col("event_ts").alias("first_event_ts"),
            col("event_ts").alias("last_event_ts"),
            col("actor_login").alias("last_actor"),
        )

    def process(self, batch_df: DataFrame, batch: str) -> None:
        """Upsert one micro-batch by merging its totals with the stored totals."""
        if self._table.has(batch):
            return
        if self._table.is_new():
            add_rows(self._table, self._combined(batch_df), batch, ["repo_name"])
            return
        with cached(self._combined(batch_df)) as batch_totals:
            candidates = ScanBounds.of(batch_totals, self._table, "repo_name").locate(
                self._table
            )
            with cached(
                candidates.join(batch_totals, "repo_name", "left_semi")
            ) as existing:
                merged = self._combined(
                    batch_totals.unionByName(existing.drop(FILE_COLUMN))
                )
                replace_rows(
                    self._table, existing, merged, ["repo_name"], batch, ["repo_name"]
                )

    def read(self) -> DataFrame:
        """Return the serving table."""
        return self._table.read()

    def _combined(self, totals: DataFrame) -> DataFrame:
        newest_first = struct(
            -unix_micros("last_event_ts"), isnull("last_actor"), "last_actor"
        )
        return totals.groupBy("repo_name").agg(
            *[F.sum(name).alias(name) for name in self._COUNTS],
            F.min("first_event_ts").alias("first_event_ts"),
            F.max("last_event_ts").alias("last_event_ts"),
            F.min(newest_first)["last_actor"].alias("last_actor"),
        )


class ActorSessions(View):
    """Sessions per developer, in which consecutive events are at most 30 minutes apart.

    Events are pre-aggregated into 30-minute buckets, which cannot contain a session boundary. This
    caps the sort at 48 rows per account per day. Sessions are stored sorted by end time, which
    clusters the open sessions in a few files.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._table = Table(spark, output)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the actor, timestamp and commit count of each event."""
        valid_events = stream.filter(all_not_null("actor_login", "event_ts"))
        return valid_events.select(
            "actor_login", "event_ts", commit_count().alias("entries")
        )

    def process(self, batch_df: DataFrame, batch: str) -> None:
        """Extend, merge or insert sessions, rewriting only those that the new events could affect."""
        if self._table.has(batch):
            return
        partial_sessions = batch_df.groupBy(
            "actor_login", period_index("event_ts", SESSION_GAP_SECONDS).alias("slot")
        ).agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            count("*").alias("events"),
            F.sum("entries").alias("commits"),
        )
        if self._table.is_new():
            add_rows(
                self._table, self._joined(partial_sessions), batch, ["session_end"]
            )
            return
        with cached(partial_sessions), cached(
            self._within_reach(partial_sessions)
        ) as existing:
            merged = self._joined(
                partial_sessions.unionByName(existing, allowMissingColumns=True)
            )
            replace_rows(
                self._table,
                existing,
                merged,
                ["actor_login", "session_start"],
                batch,
                ["session_end"],
            )

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        return self._table.read().drop("date")

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions, starting a new session wherever inactivity exceeds the session gap."""
        by_start = Window.partitionBy("actor_login").orderBy("session_start")
        max_prior_end = F.max(unix_micros("session_end")).over(
            by_start.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = unix_micros("session_start") - max_prior_end
        return (
            partial_sessions.withColumn(
                "opens", gap_micros > SESSION_GAP_SECONDS * MICROS_PER_SECOND
            )
            .withColumn("session", count_if("opens").over(by_start))
            .groupBy("actor_login", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("events").alias("events"),
                F.sum("commits").alias("commits"),
                utc_date(F.max("session_end")).alias("date"),
            )
            .drop("session")
        )

    def _within_reach(self, partial_sessions: DataFrame) -> DataFrame:
        """Return the stored sessions that could merge with their actor's new partial sessions."""
        gap = expr(f"INTERVAL {SESSION_GAP_SECONDS} SECONDS")
        bounds = partial_sessions.groupBy("actor_login").agg(
            (F.min("session_start") - gap).alias("since"),
            (F.max("session_end") + gap).alias("until"),
        )
        min_micros, min_date = bounds.agg(
            unix_micros(F.min("since")), utc_date(F.min("since")).cast("string")
        ).first()
        stored = self._table.locate(
            [date for date in self._table.partitions if min_date and date >= min_date]
        )
        recent = stored.filter(
            col("session_end") >= timestamp_micros(lit(min_micros or 0))
        )
        return lookup(recent, bounds, "actor_login").filter(
            "session_end >= since AND session_start <= until"
        )


class ForkFollowUps(View):
    """Matches each fork to the developer's first pull request to that repository within a day, if any."""

    _PAIR = ("actor_login", "repo_name")

    def __init__(self, spark: SparkSession, output: str) -> None:
        event_counts = RunningTotals(
            spark, f"{output}/forks_and_pull_requests", {"copies": "sum"}
        )
        self._outcomes = DerivedTable(
            event_counts,
            f"{output}/outcomes",
            self._settle,
            self._PAIR,
            reads_next_day=True,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select fork and pull request events."""
        events = stream.filter(
            all_not_null(*self._PAIR, "event_ts") & col("type").isin(FORK, PULL_REQUEST)
        )
        return events.select(
            *self._PAIR, "type", "event_ts", utc_date("event_ts").alias("date")
        )

    def process(self, batch_df: DataFrame, batch: str) -> None:
        """Store one micro-batch's forks and pull requests, and recompute the affected actor-repository pairs."""
        self._outcomes.add(
            batch_df.groupBy(*batch_df.columns).agg(count("*").alias("copies")), batch
        )

    def read(self) -> DataFrame:
        """Return one row per fork; `pull_ts` is null until a pull request matches."""
        return self._outcomes.read().drop("date")

    def _settle(self, events: DataFrame) -> DataFrame:
        forks = events.filter(col("type") == FORK)
        pulls = events.filter(col("type") == PULL_REQUEST).withColumn(
            "pulled", col("event_ts")
        )
        joined = as_of_join(
            forks,
            pulls,
            self._PAIR,
            "event_ts",
            {"next": lowest("pulled")},
            look_ahead=True,
        )
        wait_micros = unix_micros("next") - unix_micros("event_ts")
        pull_ts = when(
            wait_micros <= PULL_REQUEST_WAIT_SECONDS * MICROS_PER_SECOND, col("next")
        )
        return joined.select(
            *self._PAIR,
            col("event_ts").alias("fork_ts"),
            pull_ts.alias("pull_ts"),
            seconds_between("event_ts", pull_ts).alias("wait_seconds"),
            "date",
        )
