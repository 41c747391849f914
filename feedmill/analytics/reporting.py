"""Statistics, chart data and a Markdown report for any stored event dataset.

The dataset may have any schema: a missing column yields an empty statistic rather than an error.
Events are aggregated in parallel, and each statistic reads only the column it needs. Only the small
aggregated results (top ten repositories, event types, sentiment labels) are ranked in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat,
    count,
    desc,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
)
from pyspark.sql.types import ArrayType, StructType, TimestampNTZType

from feedmill.functions.columns import length_or_zero, unpivot_cases, or_zero
from feedmill.functions.times import (
    MINUTE,
    format_iso_timestamp,
    period_start,
    utc_date,
)
from feedmill.operators.events import commit_count, explode_commit_messages
from feedmill.operators.metrics import TOP_N
from feedmill.operators.ordered import total, with_running_aggregates
from feedmill.operators.scoring import Scorer
from feedmill.sinks.files import Folder

REPORT_NAME = "report.md"


def value_counts(events: DataFrame, column: str) -> DataFrame:
    """Count rows per non-null value of `column`, returned as `label, n`."""
    label = (col(column) if column in events.columns else lit(None)).cast("string")
    return (
        events.filter(label.isNotNull())
        .groupBy(label.alias("label"))
        .agg(count("*").alias("n"))
    )


def top_repos(events: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the top repositories by row count as `label, n`, breaking ties by ascending name."""
    return value_counts(events, "repo_name").orderBy(*_count_desc_order()).limit(top_n)


def count_events_per_minute(events: DataFrame) -> DataFrame:
    """Count events per UTC minute as `minute, n`, omitting minutes with no events."""
    event_ts = col("event_ts")
    if isinstance(events.schema["event_ts"].dataType, TimestampNTZType):
        event_ts = concat(event_ts.cast("string"), lit("Z"))
    minute = period_start(event_ts.try_cast("timestamp"), MINUTE)
    return events.groupBy(minute.alias("minute")).agg(count("*").alias("n")).dropna()


def profile(events: DataFrame) -> DataFrame:
    """Return descriptive statistics as rows of `metric, item, n`."""
    null_item = lit(None).cast("string")
    totals = events.select(_commit_entry_count(events).alias("entries")).agg(
        count("*").alias("rows"), or_zero(F.sum("entries")).alias("commits_count")
    )
    cases = {name: {"item": null_item, "n": col(name)} for name in totals.columns}
    column_names = events.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(events.columns))
    )
    breakdowns = {
        "columns": column_names.select("col", col("pos") + 1),
        "top_repos": top_repos(events),
        "event_types": value_counts(events, "type"),
        "sentiment": value_counts(events, "sentiment"),
    }
    metric_dfs = [df.select(lit(metric), "*") for metric, df in breakdowns.items()]
    return reduce(
        DataFrame.union, metric_dfs, totals.select(unpivot_cases("metric", cases))
    )


def build_dashboard_datasets(
    events: DataFrame, scorer: Scorer | None = None
) -> DataFrame:
    """Build the data for the four dashboard charts as rows of `figure, label, place, n`.

    Sentiment comes from the `sentiment` column if present, otherwise from scoring commits with `scorer`.
    """
    figures = {
        "top_repos": _rank_by_count(top_repos(events)),
        "event_types": _rank_by_count(value_counts(events, "type")),
        "sentiment": _rank_by_count(
            value_counts(_with_sentiment(events, scorer), "sentiment")
        ),
    }
    if "event_ts" in events.columns:
        # Reference `n` in the count so both passes of `with_running_aggregates` reuse one aggregation of the events.
        running_aggs = {"place": total((col("n") > 0).cast("int"))}
        series = with_running_aggregates(
            count_events_per_minute(events),
            [],
            utc_date("minute"),
            ["minute"],
            running_aggs,
        )
        figures["events_time_series"] = series.withColumn(
            "label", format_iso_timestamp("minute")
        )
    figure_dfs = [
        df.select(lit(figure).alias("figure"), "label", col("place").cast("int"), "n")
        for figure, df in figures.items()
    ]
    return reduce(DataFrame.union, figure_dfs)


def build_report_lines(events: DataFrame) -> DataFrame:
    """Build the Markdown report as rows of `line_no, line`."""

    def format_bullets(counts: DataFrame, section: int) -> DataFrame:
        line = concat(lit("- "), "label", lit(": "), col("n").cast("string"))
        return counts.select(lit(section), -col("n"), "label", line)

    # Static lines before, between and after the two bullet lists (sections 1 and 3).
    template = {
        0: [
            "# Analytics Report",
            "",
            "## Summary",
            "",
            concat(lit("- Rows: "), col("rows").cast("string")),
            f"- Columns: {', '.join(events.columns)}",
            "",
            "## Top Repositories",
        ],
        2: ["", "## Event Types"],
        4: [""],
    }
    template_lines = [
        struct(lit(section), lit(rank), lit(""), lit(line))
        for section, lines in template.items()
        for rank, line in enumerate(lines)
    ]
    lines = (
        events.agg(count("*").alias("rows"))
        .select(
            inline(array(*template_lines)).alias("section", "rank", "label", "line")
        )
        .union(format_bullets(top_repos(events), 1))
        .union(format_bullets(value_counts(events, "type"), 3))
    )
    line_no = row_number().over(Window.orderBy("section", "rank", "label"))
    return lines.select(line_no.alias("line_no"), "line")


def write_report(lines: DataFrame, output_dir: str, filename: str = REPORT_NAME) -> str:
    """Write the output of `build_report_lines` to a single new UTF-8 file and return its path."""
    text = (
        row.line if row.line_no == 1 else f"\n{row.line}"
        for row in lines.orderBy("line_no").toLocalIterator()
    )
    Folder(lines.sparkSession, output_dir).create_text(filename, text)
    return f"{output_dir}/{filename}"


def _count_desc_order() -> list[Column]:
    return [desc("n"), asc("label")]


def _rank_by_count(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "place", row_number().over(Window.orderBy(*_count_desc_order()))
    )


def _get_commit_fields(events: DataFrame) -> list[str] | None:
    """Return the field names of the `commits` elements, or None if the column is missing or not an array."""
    commits_type = (
        events.schema["commits"].dataType if "commits" in events.columns else None
    )
    if not isinstance(commits_type, ArrayType):
        return None
    return (
        commits_type.elementType.names
        if isinstance(commits_type.elementType, StructType)
        else []
    )


def _commit_entry_count(events: DataFrame) -> Column:
    fields = _get_commit_fields(events)
    if fields is None:
        return lit(0)
    return commit_count() if "author" in fields else length_or_zero("commits")


def _with_sentiment(events: DataFrame, scorer: Scorer | None) -> DataFrame:
    if (
        "sentiment" in events.columns
        or not scorer
        or "message" not in (_get_commit_fields(events) or [])
    ):
        return events
    return scorer.score(explode_commit_messages(events).dropna())
