WITH extents AS (
    SELECT topic, max(msg_offset) - min(msg_offset) + 1 AS span, count(DISTINCT msg_offset) AS found, count(*) AS n
    FROM topic_records GROUP BY topic, partition_no
)
SELECT topic, count(*) AS partitions, sum(span)::BIGINT AS expected, sum(found)::BIGINT AS delivered,
    sum(n - found)::BIGINT AS repeated_reads, sum(found) >= sum(span) AS passed
FROM extents GROUP BY topic
