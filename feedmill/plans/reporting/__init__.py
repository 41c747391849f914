"""Profiling and reporting queries over a stored event dataset with any schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.analytics import reporting
from feedmill.operators.scoring import Lexicon
from feedmill.plans.workspace import Workspace
from feedmill.scratch import materialize
from feedmill.sources.tables import read_parquet, read_table, table_path


def event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the events: row count, columns, top repositories, event types and total commits.

    One row per `metric` and `item`. For a column, `n` is its position; otherwise it is a count.
    """
    return reporting.profile(_read_events(spark, data_dir))


def analytics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Markdown report and return its numbered lines.

    The report has a summary, then lists the top ten repositories and all event types by descending count.
    """
    lines = materialize(reporting.build_report_lines(_read_events(spark, data_dir)))
    reporting.write_report(lines, Workspace(spark, "analytics_report").output)
    return lines


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart datasets: top repositories, event types, events per minute and sentiment.

    One row per `figure` and `label`, with its count (`n`) and position on the chart's axis (`place`).
    """
    lexicon = Lexicon(read_table(spark, data_dir, "sentiment_lexicon"))
    return reporting.build_dashboard_datasets(_read_events(spark, data_dir), lexicon)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "repo_events"))
