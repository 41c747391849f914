"""Tests for statistics, charts and reports on datasets whose schema differs from the event table's."""

from __future__ import annotations

from pathlib import Path

from feedmill.analytics import reporting
from tests.comparison import assert_same_rows, collect_rows


def test_missing_columns_produce_empty_statistics(spark):
    df = spark.createDataFrame(
        [("positive", "none"), ("positive", "x"), (None, None)],
        ["sentiment", "commits"],
    )
    assert_same_rows(
        collect_rows(reporting.profile(df)),
        [
            ("rows", None, 3),
            ("columns", "sentiment", 1),
            ("columns", "commits", 2),
            ("commits_count", None, 0),
            ("sentiment", "positive", 2),
        ],
    )
    assert collect_rows(reporting.build_dashboard_datasets(df)) == [
        ("sentiment", "positive", 1, 2)
    ]


def test_timestamp_ntz_is_treated_as_utc(spark):
    events_df = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-01 09:05:59' AS event_ts")
    assert collect_rows(reporting.build_dashboard_datasets(events_df)) == [
        ("events_time_series", "2025-03-01T09:05:00Z", 1, 1)
    ]


def test_report_is_single_utf8_file_with_empty_section_for_missing_column(
    spark, tmp_path
):
    events_df = spark.createDataFrame(
        [("é/ü",), ("z/z",), ("a/b",), ("é/ü",), (None,)], "repo_name string"
    )
    path = reporting.write_report(
        reporting.build_report_lines(events_df), str(tmp_path), "weekly.md"
    )
    assert Path(path) == tmp_path / "weekly.md"
    assert Path(path).read_text("utf-8") == (
        "# Analytics Report\n\n## Summary\n\n- Rows: 5\n- Columns: repo_name\n\n"
        "## Top Repositories\n- é/ü: 2\n- a/b: 1\n- z/z: 1\n\n## Event Types\n"
    )
