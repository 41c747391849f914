"""Developer activity, retention and language metrics.

Windows partitioned by account hold at most one row per day, regardless of the account's event count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    desc,
    explode,
    from_utc_timestamp,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    unix_date,
    when,
)

from feedmill.functions.columns import all_not_null
from feedmill.functions.sketches import distinct_sketch
from feedmill.functions.times import DAYS_PER_WEEK, utc_date, utc_hour, utc_weekday
from feedmill.operators.dimensions import (
    BOT,
    current_profiles,
    valid_timezone_or_null,
    latest_snapshots,
)
from feedmill.operators.events import explode_commit_shas
from feedmill.operators.joins import lookup
from feedmill.operators.metrics import TOP_N
from feedmill.operators.ranking import top_n_per_group


def count_active_developers(events: DataFrame) -> DataFrame:
    """Compute exact counts of daily active, trailing 7-day active, new and day-over-day retained developers."""
    actor_window = Window.partitionBy("actor_login").orderBy("date")
    # Each active day counts its developer until their next active day, for at most a week. These
    # intervals never overlap, so weekly counts are plain sums and need no second distinct count.
    span_days = least(
        date_diff(lead("date").over(actor_window), "date"), lit(DAYS_PER_WEEK)
    )
    days_since_last_active = date_diff("date", lag("date").over(actor_window))
    span_counts = (
        _get_active_days(events)
        .select("date", span_days.alias("span"), days_since_last_active.alias("pause"))
        .groupBy("date", "span")
        .agg(
            count("*").alias("active"),
            count_if(isnull("pause")).alias("newcomers"),
            count_if(col("pause") == 1).alias("retained"),
        )
    )
    exploded_spans = span_counts.withColumn(
        "later", explode(sequence(lit(0), col("span") - 1))
    )
    same_day_aggs = [
        F.sum(when(col("later") == 0, col(name))).alias(name)
        for name in ("active", "newcomers", "retained")
    ]
    by_date = exploded_spans.groupBy(date_add("date", "later").alias("date"))
    return by_date.agg(*same_day_aggs, F.sum("active").alias("active_7d")).filter(
        "active > 0"
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of developers, grouped by first active date."""
    cohort_date = F.min("date").over(Window.partitionBy("actor_login"))
    cohort_activity = (
        _get_active_days(events)
        .withColumn("cohort_date", cohort_date)
        .groupBy("cohort_date", date_diff("date", "cohort_date").alias("day_offset"))
        .agg(count("*").alias("active"))
    )
    cohorts = cohort_activity.groupBy("cohort_date").agg(
        map_from_entries(collect_list(struct("day_offset", "active"))).alias(
            "by_offset"
        ),
        date_add("cohort_date", F.max("day_offset")).alias("last_seen"),
    )
    last_date = F.max("last_seen").over(Window.partitionBy())
    return (
        cohorts.withColumn("days", date_diff(last_date, "cohort_date"))
        .withColumn("day_offset", explode(sequence(lit(0), "days")))
        .selectExpr(
            "cohort_date",
            "day_offset",
            "by_offset[0] AS cohort_size",
            "coalesce(by_offset[day_offset], 0) AS active",
        )
        .withColumn("retention", col("active") / col("cohort_size"))
    )


def aggregate_activity_by_local_time(
    events: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Count events and distinct developers by profile time zone, local weekday and local hour."""
    timezones = current_profiles(profiles).select(
        "actor_login", valid_timezone_or_null(col("timezone")).alias("timezone")
    )
    local_ts = from_utc_timestamp("event_ts", col("timezone"))
    return (
        lookup(
            events.filter(all_not_null("event_ts")), timezones.dropna(), "actor_login"
        )
        .withColumn("wall_clock", local_ts)
        .groupBy(
            "timezone",
            utc_weekday("wall_clock").alias("local_weekday"),
            utc_hour("wall_clock").alias("local_hour"),
        )
        .agg(count("*").alias("events"), count_distinct("actor_login").alias("actors"))
    )


def rank_developers_by_language(
    events: DataFrame, snapshots: DataFrame, profiles: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return the top developers per language by distinct commit count, excluding known bots."""
    languages = (
        latest_snapshots(snapshots).select("repo_name", "main_language").dropna()
    )
    bots = current_profiles(profiles).filter(col("account_kind") == BOT)
    commits = explode_commit_shas(
        events.filter(all_not_null("actor_login")), "actor_login", "repo_name"
    )
    developers = (
        lookup(commits, languages, "repo_name")
        .groupBy("main_language", "actor_login")
        .agg(
            count_distinct("sha").alias("commits"),
            count_distinct("repo_name").alias("repos"),
        )
        .join(bots, "actor_login", "left_anti")
    )
    ranked = top_n_per_group(
        developers, ["main_language"], [desc("commits"), "actor_login"], top_n
    )
    return ranked.select("main_language", "place", "actor_login", "commits", "repos")


def build_daily_actor_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and an HLL sketch of distinct actors per event type and day."""
    valid_events = events.filter(all_not_null("type", "actor_login", "event_ts"))
    return valid_events.groupBy("type", utc_date("event_ts").alias("date")).agg(
        count("*").alias("events"), distinct_sketch("actor_login").alias("sketch")
    )


def estimate_weekly_actors(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct actors per event type from `build_daily_actor_sketches` output."""
    week_window = (
        Window.partitionBy("type")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    return sketches.select(
        "type",
        "date",
        "events",
        hll_sketch_estimate("sketch").alias("day_estimate"),
        hll_sketch_estimate(hll_union_agg("sketch").over(week_window)).alias(
            "week_estimate"
        ),
    )


def _get_active_days(events: DataFrame) -> DataFrame:
    valid_events = events.filter(all_not_null("actor_login", "event_ts"))
    return valid_events.select(
        "actor_login", utc_date("event_ts").alias("date")
    ).distinct()
