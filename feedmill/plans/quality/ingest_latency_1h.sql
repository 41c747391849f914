WITH latencies AS (
    SELECT date_trunc('hour', ingest_ts) AS window_start,
        list_sort(list(floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000)::BIGINT)) AS ms, count(*) AS n
    FROM {{stored_events}} WHERE event_ts IS NOT NULL GROUP BY ALL
)
SELECT window_start, n AS events, ms[(n * 50 + 99) // 100] AS p50_ms, ms[(n * 95 + 99) // 100] AS p95_ms,
    ms[(n * 99 + 99) // 100] AS p99_ms, ms[n] AS max_ms
FROM latencies
