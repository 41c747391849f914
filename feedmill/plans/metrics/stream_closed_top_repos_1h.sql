WITH punctual AS (
    SELECT date_trunc('hour', event_ts) AS window_start, repo_name, event_ts
    FROM {{clocked_events}} WHERE NOT is_late AND id IS NOT NULL AND repo_name IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, window_start::DATE AS date,
    row_number() OVER (PARTITION BY window_start ORDER BY events_count DESC, repo_name)::INT AS place,
    repo_name, events_count
FROM (SELECT window_start, repo_name, count(*) AS events_count FROM punctual GROUP BY ALL)
WHERE window_start + INTERVAL 70 MINUTE <= (SELECT max(event_ts) FROM punctual)
QUALIFY place <= 10
