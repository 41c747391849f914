"""Tests that batch writes are atomic and idempotent, and that any Parquet reader sees a table's current rows."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedmill.jobs.archive import compact
from feedmill.sinks import rewrites
from feedmill.sinks import table as table_module
from feedmill.sinks.files import Folder
from feedmill.sinks.table import REPLACED, ConcurrentWriteError, Table
from feedmill.sinks.totals import RunningTotals
from feedmill.sources.tables import create_literal_df, read_parquet
from tests.comparison import read_cross_checked_rows, collect_rows

MONDAY, TUESDAY = "2025-03-03", "2025-03-04"


@pytest.fixture
def counts(spark):
    def make_df(*rows: tuple):
        records = [dict(zip(("date", "key", "n"), row)) for row in rows]
        return create_literal_df(spark, records, "date date, key string, n long")

    return make_df


def test_replayed_batch_is_ignored_and_output_is_plain_parquet(spark, tmp_path, counts):
    for batch_id in ("first", "first", "second", "first", None, None):
        Table(spark, str(tmp_path)).append(counts((MONDAY, batch_id, 1)), batch_id)
    assert read_cross_checked_rows(spark, tmp_path, "key") == [
        (None,),
        (None,),
        ("first",),
        ("second",),
    ]
    assert [path.name for path in tmp_path.glob("[!_.]*")] == [f"date={MONDAY}"]


@pytest.mark.parametrize("renames", range(7))
def test_write_is_atomic_when_interrupted_at_any_step(
    spark, tmp_path, counts, monkeypatch, renames
):
    def replace() -> None:
        Table(spark, str(tmp_path)).replace(
            counts((MONDAY, "new", 1), (None, "new", 1)), batch="fix"
        )

    Table(spark, str(tmp_path)).append(counts((MONDAY, "old", 1), (TUESDAY, "old", 1)))
    original_publish = Folder.publish
    allowed_renames = iter(range(renames))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Folder,
            "publish",
            lambda *args: (next(allowed_renames), original_publish(*args)),
        )
        replace()
    assert (
        collect_rows(read_parquet(spark, str(tmp_path)), "key")
        == [("old" if renames < 2 else "new",)] * 2
    )
    replace()
    assert read_cross_checked_rows(spark, tmp_path, "key") == [("new",)] * 2


def test_replace_preserves_other_partitions(spark, tmp_path, counts):
    table = Table(spark, str(tmp_path))
    table.append(
        counts((MONDAY, "old", 1), (TUESDAY, "other", 1), (None, "emptied", 1))
    )
    files = table.files({TUESDAY})
    table.replace(counts((MONDAY, "new", 1)), {MONDAY, None})
    assert read_cross_checked_rows(spark, tmp_path, "key") == [("new",), ("other",)]
    assert table.files({TUESDAY}) == files


def test_rewrite_does_not_lose_or_duplicate_concurrent_writes(spark, tmp_path, counts):
    table = Table(spark, str(tmp_path))
    other = Table(spark, str(tmp_path))
    table.append(counts((MONDAY, "first", 1)))
    table.write(
        table.read(),
        outgoing=table.files(),
        inspect=lambda _: other.append(counts((MONDAY, "meanwhile", 1))),
    )
    with pytest.raises(ConcurrentWriteError):
        table.write(
            table.read(), outgoing=table.files(), inspect=lambda _: compact(other)
        )
    assert read_cross_checked_rows(spark, tmp_path, "key") == [
        ("first",),
        ("meanwhile",),
    ]


@pytest.mark.parametrize("partition_by, batches", [("date", 20), (None, 4)])
def test_totals_have_one_row_per_key_and_bounded_file_count(
    spark, tmp_path, counts, monkeypatch, partition_by, batches
):
    monkeypatch.setattr(rewrites, "MERGE_AT", 3)
    totals = RunningTotals(spark, str(tmp_path), {"n": "sum"}, partition_by)
    expected = Counter()
    for batch_id in range(batches):
        rows = [
            (MONDAY, "a", 1),
            (MONDAY, None, 2),
            (None, "b", 4),
            (TUESDAY, f"key {batch_id % 11}", 8),
        ]
        totals.add(counts(*rows), str(batch_id))
        expected.update({key: n for _, key, n in rows})
    assert len(totals.table.files()) <= 4
    for _ in range(2):
        actual = read_cross_checked_rows(spark, tmp_path, "key", "n")
        assert len(actual) == len(expected) and dict(actual) == expected
        compact(totals.table)


def test_fully_retracted_key_is_removed(spark, tmp_path, counts):
    totals = RunningTotals(spark, str(tmp_path), {"n": "sum"})
    totals.add(
        counts((MONDAY, "gone", 2), (MONDAY, "uncounted", 0), (MONDAY, "early", -1))
    )
    totals.add(
        counts((MONDAY, "gone", -2), (MONDAY, "uncounted", 0), (MONDAY, "early", 1))
    )
    assert read_cross_checked_rows(spark, tmp_path, "key", "n") == [("uncounted", 0)]


def test_cleanup_only_deletes_files_and_batch_markers_from_current_run(
    spark, tmp_path, counts, monkeypatch
):
    monkeypatch.setattr(table_module, "_MARKS_KEPT", 1)
    Table(spark, str(tmp_path)).append(counts((MONDAY, "earlier run", 1)), "earlier")
    table = Table(spark, str(tmp_path))
    for key in ("replaced", "current"):
        table.replace(counts((MONDAY, key, 1)), batch=key)
    assert read_cross_checked_rows(spark, tmp_path, "key") == [("current",)]
    assert [
        pq.read_table(file)["key"][0].as_py()
        for file in Path(tmp_path, REPLACED).rglob("*.parquet")
    ] == ["earlier run"]
    assert [table.has(batch_id) for batch_id in ("earlier", "replaced", "current")] == [
        True,
        False,
        True,
    ]


def test_empty_table_keeps_schema_and_missing_table_raises(spark, tmp_path, counts):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(counts())
    compact(table)
    assert table.read().columns == ["date", "key", "n"] and table.read().isEmpty()


def test_files_are_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("note", ["grüß ", "dich"])
    with pytest.raises(FileExistsError):
        folder.create_text("note", ["other"])
    assert folder.read_text("note") == "grüß dich"
