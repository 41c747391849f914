"""Per-batch progress metrics for streaming queries."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from feedmill.functions.times import utc_date
from feedmill.sinks.rewrites import add_rows
from feedmill.sinks.table import Table
from feedmill.sources.tables import create_literal_df

_OBSERVATION_NAME = "validity"
_PROGRESS_SCHEMA = """
    query_name string, run_id string, batch_id bigint, started_at timestamp,
    input_rows bigint, total_rows bigint, rejected_rows bigint, backlog_rows bigint,
    input_rows_per_second double, processed_rows_per_second double,
    batch_ms bigint, sink_ms bigint,
    state_rows bigint, state_bytes bigint, late_state_rows bigint, watermark timestamp"""


def observe_rejects(validated_df: DataFrame) -> DataFrame:
    """Attach an observed metric that counts rows with a non-null `reason`, without an extra pass."""
    return validated_df.observe(_OBSERVATION_NAME, count("reason").alias("rejected"))


class ProgressLog:
    """Writes query progress to a metrics table. Pass `record` to a runner as `on_progress`.

    A growing backlog, or batches that exceed the trigger interval, indicate that more capacity is needed.
    Kafka reports its own lag. For a file source, `count_source_rows` returns its total row count.
    A batch that finishes within a second of a crash may not be recorded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        count_source_rows: Callable[[], int] | None = None,
    ) -> None:
        self._table = Table(spark, path)
        self._landed_rows = count_source_rows
        self._totals: Counter[str] = Counter()
        if not self._table.is_new():
            totals_per_query = (
                self._table.read().groupBy("query_name").agg(F.max("total_rows"))
            )
            self._totals.update(dict(totals_per_query.collect()))

    def record(self, reports: list[dict]) -> None:
        """Append one row per Spark progress report."""
        source_row_count = self._landed_rows() if self._landed_rows else None
        progress_df = create_literal_df(
            self._table.spark,
            [self._row(r, source_row_count) for r in reports],
            _PROGRESS_SCHEMA,
        )
        add_rows(self._table, progress_df.withColumn("date", utc_date("started_at")))

    def read(self) -> DataFrame:
        """Return one row per query and batch."""
        if self._table.is_new():
            return create_literal_df(self._table.spark, [], _PROGRESS_SCHEMA)
        return self._table.read().drop("date")

    def _row(self, report: dict, source_row_count: int | None) -> dict:
        name = report["name"]
        state_operators = report["stateOperators"]
        self._totals[name] += report["numInputRows"]
        return {
            "query_name": name,
            "run_id": report["runId"],
            "batch_id": report["batchId"],
            "started_at": report["timestamp"],
            "input_rows": report["numInputRows"],
            "total_rows": self._totals[name],
            "rejected_rows": report.get("observedMetrics", {})
            .get(_OBSERVATION_NAME, {})
            .get("rejected"),
            "backlog_rows": (
                _get_offset_lag(report)
                if source_row_count is None
                else max(source_row_count - self._totals[name], 0)
            ),
            "input_rows_per_second": report.get("inputRowsPerSecond"),
            "processed_rows_per_second": report.get("processedRowsPerSecond"),
            "batch_ms": report["durationMs"]["triggerExecution"],
            "sink_ms": report["durationMs"]["addBatch"],
            "state_rows": sum(operator["numRowsTotal"] for operator in state_operators),
            "state_bytes": sum(
                operator["memoryUsedBytes"] for operator in state_operators
            ),
            "late_state_rows": sum(
                operator["numRowsDroppedByWatermark"] for operator in state_operators
            ),
            "watermark": report.get("eventTime", {}).get("watermark"),
        }


def _get_offset_lag(report: dict) -> int | None:
    """Return the total Kafka offset lag, or None if no source reports `{topic: {partition: offset}}` offsets."""
    lags = [
        latest_offset - source["endOffset"].get(topic, {}).get(partition, latest_offset)
        for source in report["sources"]
        for topic, partitions in (source.get("latestOffset") or {}).items()
        if isinstance(partitions, dict)
        for partition, latest_offset in partitions.items()
    ]
    return sum(lags) if lags else None
