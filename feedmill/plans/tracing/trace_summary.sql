SELECT trace_id, count(*) AS records, count(DISTINCT span_id) AS parent_spans, count(DISTINCT topic) AS topics,
    count(*) FILTER (topic = 'code_events_dlq') AS dead_letters, min(ingest_ts) AS first_ts,
    (epoch_us(max(ingest_ts)) - epoch_us(min(ingest_ts))) // 1000 AS duration_ms
FROM {{records}}, {{trace_context}}
WHERE trace_id IS NOT NULL GROUP BY trace_id
