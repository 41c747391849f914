SELECT date_trunc('hour', event_ts) AS window_start, event_ts::DATE AS date, repo_name, count(*) AS events_count,
    count(*) FILTER (ingest_ts > date_trunc('hour', event_ts) + INTERVAL 70 MINUTE) AS late_count
FROM {{stored_events}}
WHERE id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
