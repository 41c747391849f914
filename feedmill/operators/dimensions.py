"""Current and point-in-time lookups on the slowly changing account and repository dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    desc,
    lit,
    struct,
    substring_index,
    try_make_timestamp,
    when,
)

from feedmill.functions.columns import length_or_zero
from feedmill.operators.joins import lookup
from feedmill.operators.ordered import as_of_join, highest
from feedmill.operators.ranking import first_per_group, top_n_per_group
from feedmill.scratch import materialize

BOT, HUMAN = "bot", "human"

# Histories with at most this many snapshots are joined to each of the repository's events as an array.
MAX_SHORT_HISTORY_LENGTH = 32

# The continents and oceans that IANA zone names of the form Area/City begin with.
_ZONE_AREAS = (
    "Africa|America|Antarctica|Arctic|Asia|Atlantic|Australia|Europe|Indian|Pacific"
)


def current_profiles(profiles: DataFrame) -> DataFrame:
    """Return the newest account's profile for each `actor_login`, since a login can be reassigned."""
    latest_profiles = first_per_group(profiles, ["login"], [desc("actor_id")])
    return latest_profiles.withColumnRenamed("login", "actor_login")


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the most recently fetched snapshot of each repository."""
    return first_per_group(
        snapshots, ["repo_name"], [desc("fetched_at"), desc("snapshot_id")]
    )


class LanguageHistory:
    """Point-in-time lookup of each repository's main language, built from its snapshots.

    Nearly all histories are short and are collected into one array per repository, so a lookup takes one join.
    Long histories use an as-of join with the repository's events instead.
    """

    def __init__(
        self, snapshots: DataFrame, short_history: int = MAX_SHORT_HISTORY_LENGTH
    ) -> None:
        snapshot = struct("fetched_at", "snapshot_id", "main_language").alias(
            "snapshot"
        )
        self._snapshots = snapshots.select(
            "repo_name", col("fetched_at").alias("event_ts"), snapshot
        )
        earliest = top_n_per_group(
            self._snapshots, ["repo_name"], ["snapshot"], short_history + 1
        )
        self._histories = materialize(
            earliest.groupBy("repo_name").agg(collect_list("snapshot").alias("history"))
        )
        self._is_long = length_or_zero("history") > short_history
        self._has_long = not self._histories.filter(self._is_long).isEmpty()

    def attribute(self, weights: DataFrame) -> DataFrame:
        """Map `repo_name, event_ts, weight` rows to `main_language, event_ts, weight`, as of each event's time."""
        joined = lookup(weights, self._histories, "repo_name", "left")
        prior_snapshots = F.filter(
            "history", lambda snapshot: snapshot["fetched_at"] <= col("event_ts")
        )
        enriched = (
            joined.filter(~self._is_long)
            .withColumn("current", array_max(prior_snapshots))
            .drop("history")
        )
        if self._has_long:
            group_keys = ["repo_name", "event_ts"]
            long_history_weights = (
                joined.filter(self._is_long)
                .groupBy(*group_keys)
                .agg(F.sum("weight").alias("weight"))
            )
            history = self._snapshots.groupBy(*group_keys).agg(
                F.max("snapshot").alias("snapshot")
            )
            as_of_joined = as_of_join(
                long_history_weights,
                history,
                ["repo_name"],
                "event_ts",
                {"current": highest("snapshot")},
            )
            enriched = enriched.unionByName(as_of_joined)
        return enriched.select("current.main_language", "event_ts", "weight")


def valid_timezone_or_null(zone: Column) -> Column:
    """Return the self-reported time zone if it is a valid IANA Area/City name, else null."""
    timestamp_parts = [lit(part) for part in (2000, 1, 1, 12, 0, 0)]
    is_known_zone = try_make_timestamp(*timestamp_parts, timezone=zone).isNotNull()
    return when(zone.rlike(f"^({_ZONE_AREAS})/") & is_known_zone, zone)


def extract_repo_owner(repo_name: Column | str) -> Column:
    """Return the part of `owner/name` before the first slash."""
    return substring_index(repo_name, "/", 1)
