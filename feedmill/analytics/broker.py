"""Message broker health metrics, computed from the broker log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    length,
    lit,
    nullif,
    shiftright,
    when,
)

from feedmill.functions import avro, json_text
from feedmill.functions.columns import with_pushdown_barrier, or_zero
from feedmill.functions.offsets import offset_bitmap_agg, offset_bitmap_bucket
from feedmill.functions.times import period_index, utc_date
from feedmill.functions.topics import DEFAULT_TOPICS, Topics
from feedmill.operators.ordered import (
    as_of_join,
    highest,
    consecutive_pairs,
    time_block,
)
from feedmill.operators.partitioning import ensure_parallelism
from feedmill.operators.records import deduplicate_records, parse_dead_letters
from feedmill.schemas import PARTITION_KEY, PAYLOAD_FIELDS

PEAK_SECONDS = 30
UNREADABLE = "unreadable"

# Each partition's offsets are sorted in buckets of 2**16.
_OFFSET_BUCKET_BITS = 16


def check_delivery(records: DataFrame) -> DataFrame:
    """Compare each topic's delivered record count with the count expected from its offset ranges."""
    bitmaps = records.groupBy(*PARTITION_KEY, offset_bitmap_bucket()).agg(
        offset_bitmap_agg(),
        count("*").alias("reads"),
        F.min("msg_offset").alias("lowest"),
        F.max("msg_offset").alias("highest"),
    )
    delivered_count = F.sum(bit_count("bits"))
    partition_stats = bitmaps.groupBy(*PARTITION_KEY).agg(
        (F.max("highest") - F.min("lowest") + 1).alias("expected"),
        delivered_count.alias("delivered"),
        (F.sum("reads") - delivered_count).alias("repeated_reads"),
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("expected", "delivered", "repeated_reads")
    ]
    topic_stats = partition_stats.groupBy("topic").agg(
        count("*").alias("partitions"), *sum_exprs
    )
    return topic_stats.withColumn("passed", col("delivered") >= col("expected"))


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive records in each partition."""
    offset_bucket = shiftright("msg_offset", _OFFSET_BUCKET_BITS)
    pairs = consecutive_pairs(
        records, PARTITION_KEY, offset_bucket, ["msg_offset", "ingest_ts"]
    )
    return pairs.selectExpr(
        *PARTITION_KEY,
        "earlier.msg_offset + 1 AS first_missing",
        "later.msg_offset - 1 AS last_missing",
        "later.msg_offset - earlier.msg_offset - 1 AS missing",
        "earlier.ingest_ts AS before_ts",
        "later.ingest_ts AS after_ts",
    ).filter("missing > 0")


def compute_partition_load(records: DataFrame) -> DataFrame:
    """Compute each partition's volume, share and peak rate to show the skew from keying by event type."""
    record_sizes = deduplicate_records(
        records,
        period_index("ingest_ts", PEAK_SECONDS).alias("period"),
        or_zero(length("msg_value")).alias("bytes"),
    )
    partition_stats = (
        record_sizes.groupBy(*PARTITION_KEY, "period")
        .agg(count("*").alias("n"), F.sum("bytes").alias("bytes"))
        .groupBy(*PARTITION_KEY)
        .agg(
            F.sum("n").alias("records"),
            F.sum("bytes").alias("value_bytes"),
            F.max("n").alias("peak"),
        )
    )
    record_count = col("records")
    return partition_stats.select(
        *PARTITION_KEY,
        "records",
        "value_bytes",
        (record_count / F.sum(record_count).over(Window.partitionBy("topic"))).alias(
            "topic_share"
        ),
        (record_count / F.sum(record_count).over(Window.partitionBy())).alias(
            "total_share"
        ),
        (col("peak") / PEAK_SECONDS).alias("peak_per_second"),
    )


def compute_consumer_lag(consumer_offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the lag between each committed offset and the partition's end offset at commit time."""
    committed_offsets = _deduplicate_committed_offsets(consumer_offsets)
    end_offsets = records.groupBy(
        *PARTITION_KEY, col("ingest_ts").alias("committed_at")
    ).agg((F.max("msg_offset") + 1).alias("end"))
    joined = as_of_join(
        committed_offsets,
        end_offsets,
        PARTITION_KEY,
        "committed_at",
        {"end_offset": highest("end")},
    )
    lag = col("end_offset") - col("next_offset")
    return joined.withColumn("offset_lag", when(lag < 0, 0).otherwise(lag))


def find_consumer_rewinds(consumer_offsets: DataFrame) -> DataFrame:
    """Return committed offsets that are lower than the consumer's previous commit on the same partition."""
    keys = ["consumer", *PARTITION_KEY]
    pairs = consecutive_pairs(
        _deduplicate_committed_offsets(consumer_offsets),
        keys,
        time_block("committed_at"),
        ["committed_at", "next_offset"],
    )
    return pairs.filter("later.next_offset < earlier.next_offset").selectExpr(
        *keys,
        "later.committed_at",
        "earlier.next_offset AS from_offset",
        "later.next_offset AS to_offset",
        "earlier.next_offset - later.next_offset AS offsets_repeated",
    )


def summarize_schema_usage(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Count Avro frames per day and schema ID, enriched with schema registry metadata."""
    frames = deduplicate_records(
        records, "ingest_ts", avro.frame_schema_id(col("msg_value")).alias("schema_id")
    )
    grouped = frames.filter("schema_id IS NOT NULL").groupBy(
        utc_date("ingest_ts").alias("date"), "schema_id"
    )
    usage = grouped.agg(
        count("*").alias("records"), F.max("ingest_ts").alias("last_seen")
    )
    latest_version = F.max("schema_version").over(Window.partitionBy("event_type"))
    version_status = when(col("schema_version") == latest_version, "newest").otherwise(
        "outdated"
    )
    return usage.join(
        registry.withColumn("standing", version_status), "schema_id", "left"
    ).select(
        "date",
        "schema_id",
        "event_type",
        "schema_version",
        coalesce("standing", lit("unregistered")).alias("standing"),
        "records",
        "last_seen",
    )


def summarize_dead_letters(
    records: DataFrame, topics: Topics = DEFAULT_TOPICS
) -> DataFrame:
    """Count dead-letter records and their distinct events by day, reason and event type."""
    event = with_pushdown_barrier(
        json_text.parse_object("original", "id string, type string")
    )
    dead_letters = deduplicate_records(
        parse_dead_letters(records, topics).withColumn("event", event),
        utc_date("ingest_ts").alias("date"),
        when(col("readable"), col("letter_reason"))
        .otherwise(UNREADABLE)
        .alias("reason"),
        "event.type",
        nullif("event.id", lit("")).alias("id"),
    )
    return dead_letters.groupBy("date", "reason", "type").agg(
        count("*").alias("letters"), count_distinct("id").alias("distinct_events")
    )


def profile_payload_fields(
    records: DataFrame, topics: Topics = DEFAULT_TOPICS
) -> DataFrame:
    """Count payload field occurrences by topic and JSON type, with first and last seen timestamps."""
    fields = json_text.infer_field_types(json_text.decode_utf8("msg_value"), "payload")
    with_fields = ensure_parallelism(
        records.filter(topics.is_event_topic())
    ).withColumn("fields", with_pushdown_barrier(fields))
    return (
        deduplicate_records(with_fields, "ingest_ts", "fields")
        .select("topic", "ingest_ts", inline("fields").alias("field_name", "json_kind"))
        .groupBy("topic", "field_name", "json_kind")
        .agg(
            count("*").alias("records"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(*PAYLOAD_FIELDS))
    )


def _deduplicate_committed_offsets(offsets: DataFrame) -> DataFrame:
    """Keep the highest committed offset per consumer, partition and commit timestamp."""
    return offsets.groupBy("consumer", *PARTITION_KEY, "committed_at").agg(
        F.max("next_offset").alias("next_offset")
    )
