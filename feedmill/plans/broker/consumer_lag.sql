WITH saved AS (
    SELECT consumer, topic, partition_no, committed_at, max(next_offset) AS next_offset
    FROM consumer_offsets GROUP BY ALL
), ended AS (
    SELECT *, (
        SELECT max(msg_offset) + 1 FROM topic_records r
        WHERE r.topic = s.topic AND r.partition_no = s.partition_no AND r.ingest_ts <= s.committed_at
    ) AS end_offset
    FROM saved s
)
SELECT * REPLACE (timezone('UTC', committed_at) AS committed_at),
    CASE WHEN end_offset IS NOT NULL THEN greatest(end_offset - next_offset, 0) END AS offset_lag
FROM ended
