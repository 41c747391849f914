"""Next-day forecasts of hourly event counts per type, using a multiplicative seasonal model.

    forecast = the type's mean count on comparable days * the hour's share of the daily count

Days are classified as weekdays or weekend days. Each type's hourly shares are smoothed towards
the global hourly shares, which dominate until the type has enough events of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    timestamp_seconds,
    when,
)

from feedmill.functions.columns import or_zero, all_not_null
from feedmill.functions.times import DAY, HOUR, DAYS_PER_WEEK, period_index, utc_hour
from feedmill.scratch import materialize_with_aggregate

# Weight of the global hourly shares, as a pseudo-count of events for each type.
_HOURLY_PRIOR_WEIGHT = 2000


def backtest_last_day(events: DataFrame) -> DataFrame:
    """Forecast the latest date from the days before it: `type, window_start, actual, forecast`."""
    counts, first_day, last_day = _count_hourly_events(events)
    actuals = counts.filter(col("day") == last_day).select("type", "hour", "n")
    joined = _forecast_day(counts, first_day, last_day).join(
        actuals, ["type", "hour"], "left"
    )
    return joined.select(
        "type", "window_start", or_zero("n").alias("actual"), "forecast"
    )


def forecast_next_day(events: DataFrame) -> DataFrame:
    """Forecast the day after the latest date: `type, window_start, forecast`."""
    counts, first_day, last_day = _count_hourly_events(events)
    return _forecast_day(counts, first_day, last_day + 1).drop("hour")


def _count_hourly_events(events: DataFrame) -> tuple[DataFrame, int, int]:
    """Return event counts per type, epoch day and hour, along with the first and last day."""
    day = period_index("event_ts", DAY).alias("day")
    hour = utc_hour("event_ts").alias("hour")
    counts = (
        events.filter(all_not_null("type", "event_ts"))
        .groupBy("type", day, hour)
        .agg(count("*").alias("n"))
    )
    counts, (first_day, last_day) = materialize_with_aggregate(
        counts, array(or_zero(F.min("day")), or_zero(F.max("day")))
    )
    return counts, first_day, last_day


def _forecast_day(counts: DataFrame, first_day: int, target_day: int) -> DataFrame:
    history_days = range(first_day, target_day)
    comparable_days = [
        day for day in history_days if _is_weekend(day) == _is_weekend(target_day)
    ] or history_days
    is_comparable_day = pmod("day", lit(DAYS_PER_WEEK)).isin(
        sorted({d % DAYS_PER_WEEK for d in comparable_days})
    )

    type_stats = (
        counts.filter(col("day") < target_day)
        .groupBy("type")
        .agg(
            array(*[expr(f"sum(if(hour = {hour}, n, 0))") for hour in range(24)]).alias(
                "by_hour"
            ),
            F.sum("n").alias("own"),
            (
                or_zero(F.sum(when(is_comparable_day, col("n"))))
                / max(len(comparable_days), 1)
            ).alias("level"),
        )
    )
    hourly_stats = type_stats.select(
        "*", posexplode("by_hour").alias("hour", "in_hour")
    )
    return hourly_stats.select(
        "type",
        "hour",
        timestamp_seconds(col("hour").cast("bigint") * HOUR + target_day * DAY).alias(
            "window_start"
        ),
        (col("level") * _smoothed_hour_share()).alias("forecast"),
    )


def _smoothed_hour_share() -> Column:
    global_share = F.sum("in_hour").over(Window.partitionBy("hour")) / F.sum(
        "own"
    ).over(Window.partitionBy("hour"))
    return (col("in_hour") + global_share * _HOURLY_PRIOR_WEIGHT) / (
        col("own") + _HOURLY_PRIOR_WEIGHT
    )


def _is_weekend(epoch_day: int) -> bool:
    # Epoch day 0 (1970-01-01) was a Thursday.
    return epoch_day % DAYS_PER_WEEK in (2, 3)
