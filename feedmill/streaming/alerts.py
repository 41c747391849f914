"""Security alerts from the event stream. Each alert is a row that is updated as more events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    inline,
    lit,
    regexp_extract_all,
    sha2,
    window,
)

from feedmill.functions.columns import all_not_null
from feedmill.operators.metrics import WINDOW_COLUMNS, window_columns
from feedmill.schemas import FORK
from feedmill.sinks.totals import DerivedTable, RunningTotals
from feedmill.streaming.runner import View

# Matches an assignment to a credential keyword. The secret is the only capture group.
LEAK_PATTERN = (
    r"""(?i)(?:password|secret|token|api_key) *[=:] *['"]?([A-Za-z0-9_-]{16,})"""
)


class MassForkAlerts(View):
    """Flags repositories forked by many accounts within a 10-minute window that slides every 5 minutes."""

    def __init__(self, spark: SparkSession, output: str, min_actors: int = 10) -> None:
        actor_forks = RunningTotals(
            spark, f"{output}/forkers", {"first_fork_ts": "min", "last_fork_ts": "max"}
        )
        self._alerts = DerivedTable(
            actor_forks,
            f"{output}/alerts",
            self._crowded,
            ["window_start", "repo_name"],
        )
        self._min_actors = min_actors

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the repository, actor and timestamp of each fork."""
        forks = stream.filter(
            (col("type") == FORK) & all_not_null("repo_name", "actor_login")
        )
        return forks.select("repo_name", "actor_login", "event_ts")

    def process(self, batch_df: DataFrame, batch: str) -> None:
        """Aggregate forks by window, repository and actor, and re-evaluate the affected windows."""
        actor_forks = batch_df.groupBy(
            window("event_ts", "10 minutes", "5 minutes"), "repo_name", "actor_login"
        ).agg(
            F.min("event_ts").alias("first_fork_ts"),
            F.max("event_ts").alias("last_fork_ts"),
        )
        self._alerts.add(
            actor_forks.select(*window_columns(), "*").drop("window"), batch
        )

    def read(self) -> DataFrame:
        """Return one row per window and repository with an alert."""
        return self._alerts.read().drop("date")

    def _crowded(self, actor_forks: DataFrame) -> DataFrame:
        windows = actor_forks.groupBy(*WINDOW_COLUMNS, "repo_name").agg(
            count("*").alias("actors"),
            F.min("first_fork_ts").alias("first_fork_ts"),
            F.max("last_fork_ts").alias("last_fork_ts"),
        )
        return windows.filter(col("actors") >= self._min_actors)


class CredentialAlerts(View):
    """Detects credentials leaked in commit messages, per repository.

    Each secret is hashed with SHA-256 in the task that extracts it, so the plaintext is never
    written to a shuffle file, table or log.
    """

    _ALERT_KEY = ("fingerprint", "repo_name")

    def __init__(self, spark: SparkSession, output: str) -> None:
        detections = RunningTotals(
            spark, f"{output}/sightings", {"first_seen": "min"}, partition_by=None
        )
        self._alerts = DerivedTable(
            detections, f"{output}/alerts", self._summed, self._ALERT_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Scan the full text of each commit message and return one row per secret found."""
        commits = stream.select("repo_name", "ingest_ts", inline("commits"))
        secrets = commits.withColumn(
            "secret", explode(regexp_extract_all("message", lit(LEAK_PATTERN), 1))
        )
        return secrets.select(
            sha2("secret", 256).alias("fingerprint"), "repo_name", "sha", "ingest_ts"
        )

    def process(self, batch_df: DataFrame, batch: str) -> None:
        """Store one micro-batch's detections and update the alerts for those secrets."""
        detections = batch_df.groupBy(*self._ALERT_KEY, "sha").agg(
            F.min("ingest_ts").alias("first_seen")
        )
        self._alerts.add(detections, batch)

    def read(self) -> DataFrame:
        """Return one row per secret and repository."""
        return self._alerts.read()

    def _summed(self, detections: DataFrame) -> DataFrame:
        return detections.groupBy(*self._ALERT_KEY).agg(
            count("sha").alias("commits"), F.min("first_seen").alias("first_seen")
        )
