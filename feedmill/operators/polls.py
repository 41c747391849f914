"""Parsing of landed event feed responses and tracking of each poller's high-water mark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, posexplode, struct, when

from feedmill.functions import json_text
from feedmill.functions.columns import with_pushdown_barrier, let
from feedmill.operators.ordered import highest, time_block, with_running_aggregates
from feedmill.operators.partitioning import ensure_parallelism

HTTP_OK = 200
POLL_ORDER = ("polled_at", "poll_id")
POLL_COLUMNS = ("poller_id", *POLL_ORDER)
# An element is identified by its poll and its index in the response.
ELEMENT_KEY = ("poll_id", "pos")

_ID_AND_TYPE_SCHEMA = "id string, type string"


def is_successful_poll() -> Column:
    """Return whether the feed responded with status 200 and a JSON array."""
    return col("http_status").eqNullSafe(HTTP_OK) & json_text.is_array("body")


def parse_successful_polls(polls: DataFrame) -> DataFrame:
    """Return one row per successful poll with its `elements` as JSON text, newest first."""
    elements = with_pushdown_barrier(json_text.parse_array_elements(col("body"))).alias(
        "elements"
    )
    ok_polls = ensure_parallelism(polls.filter(col("http_status") == HTTP_OK))
    return ok_polls.select(*POLL_COLUMNS, elements).filter(col("elements").isNotNull())


def explode_page_elements(pages: DataFrame) -> DataFrame:
    """Return one row per `element` with its index `pos`, keeping the page's other columns."""
    return pages.select("*", posexplode("elements").alias("pos", "element")).drop(
        "elements"
    )


def with_id_and_type(elements: DataFrame) -> DataFrame:
    """Add each element's `id` and `type` without validating its other fields."""
    parsed = with_pushdown_barrier(
        json_text.parse_object("element", _ID_AND_TYPE_SCHEMA)
    )
    return (
        elements.withColumn("_lead", parsed)
        .select("*", "_lead.id", "_lead.type")
        .drop("_lead")
    )


def id_number(id_text: Column) -> Column:
    """Cast an id of 1 to 38 digits to a decimal, otherwise null. As a string, "10" would sort before "9"."""
    return when(id_text.rlike(r"^[0-9]{1,38}\z"), id_text.try_cast("decimal(38, 0)"))


def element_number(element: Column) -> Column:
    """Return the `id_number` of an element given as JSON text."""
    return let(json_text.parse_object(element, _ID_AND_TYPE_SCHEMA)["id"], id_number)


def extract_head_ids(pages: DataFrame) -> DataFrame:
    """Extract each page's `head`: the numeric id of its first (newest) element, if it has one."""
    return pages.select(*POLL_COLUMNS, element_number(get("elements", 0)).alias("head"))


def with_poll_cursors(heads: DataFrame) -> DataFrame:
    """Add the cursor `mark`: the poller's latest non-null `head` from earlier polls. Expects one row per poll."""
    candidate = when(col("head").isNotNull(), struct(*POLL_ORDER, "head"))
    with_cursors = with_running_aggregates(
        heads,
        ["poller_id"],
        time_block("polled_at"),
        POLL_ORDER,
        {"mark": highest(candidate)},
        include_current=False,
    )
    return with_cursors.withColumn("mark", col("mark.head"))
