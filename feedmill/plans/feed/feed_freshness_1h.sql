WITH sightings AS (
    SELECT polled_at, event_ts FROM {{poll_elements}}, {{event_fields}}
    WHERE flaw IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at, event_ts) = 1
), ages AS (
    SELECT date_trunc('hour', polled_at) AS window_start,
        list_sort(list(floor((epoch_us(polled_at) - epoch_us(event_ts)) / 1000)::BIGINT)) AS ms, count(*) AS n
    FROM sightings GROUP BY ALL
)
SELECT window_start, n AS events, ms[(n * 50 + 99) // 100] AS p50_ms, ms[(n * 95 + 99) // 100] AS p95_ms,
    ms[(n * 99 + 99) // 100] AS p99_ms, ms[n] AS max_ms
FROM ages
