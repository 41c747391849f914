"""UTC time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    left,
    length,
    lit,
    make_dt_interval,
    pmod,
    regexp_substr,
    replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from feedmill.functions.columns import floor_div

# Period lengths, in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MICROS_PER_SECOND = 1_000_000
DAYS_PER_WEEK = 7

_ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"


def period_index(ts: Column | str, period_seconds: int) -> Column:
    """Return the index of the epoch-aligned period containing the timestamp."""
    return floor_div(unix_seconds(ts), period_seconds)


def period_start(ts: Column | str, period_seconds: int) -> Column:
    """Truncate the timestamp to the start of its epoch-aligned period."""
    epoch_seconds = unix_seconds(ts)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(period_seconds)))


def utc_date(ts: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(period_index(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the timestamp's hour of day in UTC, 0 to 23."""
    return pmod(period_index(ts, HOUR), lit(24)).cast("int")


def utc_weekday(ts: Column | str) -> Column:
    """Return the timestamp's ISO weekday in UTC, 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(ts)) + 1


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds elapsed from `start` to `end`, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), 1000)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from `start` to `end`, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), MICROS_PER_SECOND)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with an explicit zone; other formats and invalid dates yield null."""
    # Spark only supports zone offsets up to 18 hours, so larger ones are applied manually.
    zone_offset = regexp_substr(text, lit(r"[+-](1[89]|2[0-3]):[0-5]\d\z"))
    offset_minutes = substring(zone_offset, 2, 2).cast("int") * 60 + substring(
        zone_offset, 5, 2
    ).cast("int")
    unadjusted_ts = concat(left(text, length(text) - 6), lit("Z")).try_cast("timestamp")
    adjusted_ts = unadjusted_ts - make_dt_interval(
        mins=when(zone_offset.startswith("-"), -offset_minutes).otherwise(
            offset_minutes
        )
    )
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        coalesce(text.try_cast("timestamp"), adjusted_ts),
    )


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, truncated to seconds, e.g. 2025-03-01T09:05:07Z."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_text = timestamp_add("SECOND", unix_seconds(ts), epoch).cast("string")
    return concat(replace(utc_text, lit(" "), lit("T")), lit("Z"))
