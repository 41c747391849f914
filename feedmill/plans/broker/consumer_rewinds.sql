WITH saved AS (
    SELECT consumer, topic, partition_no, timezone('UTC', committed_at) AS committed_at, max(next_offset) AS to_offset
    FROM consumer_offsets GROUP BY ALL
), steps AS (
    SELECT *, lag(to_offset) OVER (PARTITION BY consumer, topic, partition_no ORDER BY committed_at) AS from_offset
    FROM saved
)
SELECT consumer, topic, partition_no, committed_at, from_offset, to_offset, from_offset - to_offset AS offsets_repeated
FROM steps WHERE to_offset < from_offset
