WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS in_topic, count(*) OVER () AS in_all,
        count(*) OVER (PARTITION BY topic, partition_no, time_bucket(INTERVAL 30 SECOND, ingest_ts)) AS in_interval
    FROM {{records}}
)
SELECT topic, partition_no, count(*) AS records, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
    count(*) / max(in_topic) AS topic_share, count(*) / max(in_all) AS total_share,
    max(in_interval) / 30 AS peak_per_second
FROM sized GROUP BY topic, partition_no
