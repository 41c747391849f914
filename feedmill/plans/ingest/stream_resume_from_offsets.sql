WITH saved AS (
    SELECT topic, partition_no, next_offset AS saved_offset FROM consumer_offsets WHERE consumer = 'ingest'
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY committed_at DESC, next_offset DESC) = 1
), positioned AS (
    SELECT *, coalesce(saved_offset, min(msg_offset) OVER (PARTITION BY topic, partition_no)) AS start_offset
    FROM {{records}} LEFT JOIN saved USING (topic, partition_no) WHERE on_event_topic
)
SELECT topic, partition_no, start_offset,
    count(*) FILTER (msg_offset >= start_offset) AS records_read,
    coalesce(sum(octet_length(msg_value)) FILTER (msg_offset >= start_offset), 0)::BIGINT AS bytes_read,
    coalesce(max(msg_offset + 1) FILTER (msg_offset >= start_offset), start_offset) AS next_offset
FROM positioned GROUP BY topic, partition_no, start_offset
