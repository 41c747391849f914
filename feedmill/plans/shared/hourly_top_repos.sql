-- The ten repositories with most events in each hour.
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, window_start::DATE AS date,
    row_number() OVER (PARTITION BY window_start ORDER BY events_count DESC, repo_name)::INT AS place,
    repo_name, events_count
FROM (
    SELECT date_trunc('hour', event_ts) AS window_start, repo_name, count(*) AS events_count
    FROM {{stored_events}}
    WHERE event_ts IS NOT NULL AND id IS NOT NULL AND repo_name IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10
