WITH arrivals AS (
    SELECT *, max(event_ts) OVER (
        ORDER BY floor(epoch(ingest_ts) / 10) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS seen
    FROM {{stored_events}} WHERE event_ts IS NOT NULL
)
SELECT ingest_ts::DATE AS date, delay_minutes, count(*) AS events,
    count(*) FILTER (event_ts < seen - to_minutes(delay_minutes)) AS behind,
    count(*) FILTER (date_trunc('hour', event_ts) + INTERVAL 1 HOUR <= seen - to_minutes(delay_minutes)) AS lost
FROM (SELECT *, unnest([1, 10, 60, 1440]) AS delay_minutes FROM arrivals) GROUP BY ALL
