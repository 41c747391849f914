"""A delivery check with an optional row limit and timeout, for use as a health probe."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.analytics.broker import check_delivery
from feedmill.operators.joins import lookup
from feedmill.schemas import PARTITION_KEY
from feedmill.scratch import materialize

_CANCEL_RETRY_SECONDS = 0.1


def run_bounded_delivery_check(
    records: DataFrame, max_rows: int | None = None, timeout: float | None = None
) -> DataFrame:
    """Run `check_delivery` eagerly, limited to each partition's first `max_rows` offsets if given.

    Raises `TimeoutError` if the check takes more than `timeout` seconds.
    """
    if max_rows is not None:
        start_offsets = records.groupBy(*PARTITION_KEY).agg(
            F.min("msg_offset").alias("start")
        )
        records = lookup(records, start_offsets, PARTITION_KEY).filter(
            f"msg_offset - start < {max_rows}"
        )

    sc = records.sparkSession.sparkContext
    job_tag = f"delivery-check-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # Keep cancelling: a query spans several Spark jobs, and only running jobs can be cancelled.
        wait_seconds = timeout
        while not finished.wait(wait_seconds):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)
            wait_seconds = _CANCEL_RETRY_SECONDS

    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    sc.addJobTag(job_tag)
    timeout_error = TimeoutError(f"the topics were not read within {timeout} seconds")
    try:
        report = materialize(check_delivery(records))
    except Exception as error:
        if timed_out.is_set():
            raise timeout_error from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(job_tag)
    # Short jobs may all finish between cancellation attempts, even after the timeout.
    if timed_out.is_set():
        raise timeout_error
    return report
