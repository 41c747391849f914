"""Materialized views of entity history, built from broker records that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, regexp_substr, struct, when

from feedmill.functions.times import HOUR, period_index, utc_date
from feedmill.functions.topics import DEFAULT_TOPICS, Topics
from feedmill.operators.events import filter_valid, parse_records
from feedmill.operators.joins import filter_by_key_presence, lookup
from feedmill.operators.ordered import (
    as_of_join,
    highest,
    lowest,
    with_running_aggregates,
)
from feedmill.schemas import ISSUE, ISSUE_COMMENT, PULL_REQUEST, REVIEW
from feedmill.scratch import cached
from feedmill.sinks.rewrites import ScanBounds, add_rows, replace_rows
from feedmill.sinks.table import Table
from feedmill.sinks.totals import DerivedTable, RunningTotals
from feedmill.streaming.runner import View

OPENED = "opened"
CLOSED = "closed"
RESPONDED = "responded"


class IssueLifecycles(View):
    """Tracks when each issue and pull request was opened, first answered by a non-author, and first closed.

    All lifecycle steps are stored, because a late-arriving open event can change which ones count.
    """

    _ITEM = ("repo_name", "kind", "item_number")

    def __init__(
        self, spark: SparkSession, output: str, topics: Topics = DEFAULT_TOPICS
    ) -> None:
        steps = RunningTotals(
            spark, f"{output}/steps", {"first_seen": "min"}, partition_by=None
        )
        self._items = DerivedTable(
            steps, f"{output}/items", self._lifecycles, self._ITEM
        )
        self._topics = topics

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Extract open, close and response events."""
        events = filter_valid(
            parse_records(
                stream, self._topics, number="payload.number", action="payload.action"
            )
        )
        event_type = col("type")
        action = col("action")
        step = when(event_type.isin(ISSUE_COMMENT, REVIEW), RESPONDED).when(
            action.isin(OPENED, CLOSED), action
        )
        return events.select(
            "repo_name",
            when(event_type.isin(ISSUE, ISSUE_COMMENT), "issue")
            .when(event_type.isin(PULL_REQUEST, REVIEW), "pull_request")
            .alias("kind"),
            regexp_substr("number", lit(r"^[0-9]{1,18}\z"))
            .cast("bigint")
            .alias("item_number"),
            step.alias("step"),
            "event_ts",
            "actor_login",
            "ingest_ts",
        ).dropna(subset=[*self._ITEM, "step"])

    def process(self, batch_df: DataFrame, batch: str) -> None:
        """Store one micro-batch's lifecycle steps and recompute the affected items."""
        steps = batch_df.groupBy(*self._ITEM, "step", "event_ts", "actor_login")
        self._items.add(steps.agg(F.min("ingest_ts").alias("first_seen")), batch)

    def read(self) -> DataFrame:
        """Return one row per issue or pull request whose open event has arrived."""
        return self._items.read()

    def _lifecycles(self, steps: DataFrame) -> DataFrame:
        step, actor = col("step"), col("actor_login")
        earliest = F.min(struct("event_ts", actor.isNull(), actor))
        open_events = steps.filter(step == OPENED).groupBy(*self._ITEM)
        open_events = open_events.agg(
            earliest["actor_login"].alias("author"),
            earliest["event_ts"].alias("opened_ts"),
        )
        is_response = (
            (step == RESPONDED) & actor.isNotNull() & ~actor.eqNullSafe(col("author"))
        )
        steps_since_open = lookup(steps, open_events, self._ITEM).filter(
            "event_ts >= opened_ts"
        )
        return steps_since_open.groupBy(*self._ITEM, "author", "opened_ts").agg(
            F.min(when(is_response, col("event_ts"))).alias("response_ts"),
            F.min(when(step == CLOSED, col("event_ts"))).alias("closed_ts"),
        )


class RepoNameHistory(View):
    """Name history of each repository id, stored as validity periods (SCD Type 2).

    The name observed at every event timestamp is stored. Most events match the stored periods and
    change nothing; a repository's history is reread only when an event conflicts with them.
    """

    def __init__(
        self, spark: SparkSession, output: str, topics: Topics = DEFAULT_TOPICS
    ) -> None:
        self._sightings = RunningTotals(spark, f"{output}/sightings", {"latest": "max"})
        self._periods = Table(spark, f"{output}/periods", partition_by=None)
        self._topics = topics

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Extract the repository id, name and timestamps of each event."""
        events = filter_valid(parse_records(stream, self._topics, repo_id="repo.id"))
        return events.filter("repo_id != '' AND repo_name != ''").select(
            "repo_id", "repo_name", "event_ts", "ingest_ts"
        )

    def process(self, batch_df: DataFrame, batch: str) -> None:
        """Store the names observed in one micro-batch and rebuild any conflicting periods."""
        if self._periods.has(batch):
            return
        grouped = batch_df.groupBy(
            "event_ts", "repo_id", utc_date("event_ts").alias("date")
        )
        with cached(
            grouped.agg(F.max(struct("ingest_ts", "repo_name")).alias("latest"))
        ) as observations:
            self._sightings.add(observations, batch)
            if self._periods.is_new():
                add_rows(
                    self._periods, _build_name_periods(observations), batch, ["repo_id"]
                )
            else:
                self._correct(observations, batch)

    def read(self) -> DataFrame:
        """Return one row per period; `valid_to` is exclusive, and null for the current name."""
        return self._periods.read()

    def _correct(self, observations: DataFrame, batch: str) -> None:
        candidates = ScanBounds.of(observations, self._periods, "repo_id").locate(
            self._periods
        )
        with cached(candidates.join(observations, "repo_id", "left_semi")) as stored:
            starts = stored.selectExpr(
                "repo_id",
                "valid_from AS event_ts",
                "struct(valid_from, repo_name) AS period",
            )
            matched = filter_by_key_presence(observations, stored, ["repo_id"])
            with_period = as_of_join(
                matched,
                starts,
                ["repo_id"],
                "event_ts",
                {"stored_period": highest("period")},
            )
            conflicts = with_period.filter(
                "NOT latest.repo_name <=> stored_period.repo_name"
            )
            with cached(conflicts.select("repo_id").distinct()) as renamed_ids:
                to_rebuild = filter_by_key_presence(
                    observations, stored, ["repo_id"], wanted=False
                )
                if not renamed_ids.isEmpty():
                    to_rebuild = to_rebuild.unionByName(
                        self._sightings.read().join(renamed_ids, "repo_id", "left_semi")
                    )
                stale = stored.join(renamed_ids, "repo_id", "left_semi")
                replace_rows(
                    self._periods,
                    stale,
                    _build_name_periods(to_rebuild),
                    ["repo_id"],
                    batch,
                    ["repo_id"],
                )


def _build_name_periods(observations: DataFrame) -> DataFrame:
    """Build validity periods, starting a new one whenever a repository's observed name changes."""
    names = observations.selectExpr(
        "repo_id", "latest.repo_name", "event_ts AS valid_from"
    )
    hour = period_index("valid_from", HOUR)
    previous_agg = {"previous": highest(struct("valid_from", "repo_name"))}
    lagged = with_running_aggregates(
        names, ["repo_id"], hour, ["valid_from"], previous_agg, include_current=False
    )
    starts = lagged.filter("NOT repo_name <=> previous.repo_name").drop("previous")
    next_agg = {"valid_to": lowest("valid_from")}
    return with_running_aggregates(
        starts,
        ["repo_id"],
        -hour,
        [desc("valid_from")],
        next_agg,
        include_current=False,
    )
