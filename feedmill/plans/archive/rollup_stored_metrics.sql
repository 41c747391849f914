WITH usable AS (
    SELECT date_trunc('hour', event_ts) AS window_start, event_ts::DATE AS date,
        split_part(repo_name, '/', 1) AS owner, repo_name
    FROM {{stored_events}} WHERE id IS NOT NULL AND repo_name IS NOT NULL AND event_ts IS NOT NULL
), hourly AS (
    SELECT 'repo' AS level, date, owner, repo_name, count(*) AS n FROM usable GROUP BY window_start, date, owner, repo_name
    UNION ALL SELECT 'owner', date, owner, NULL, count(*) FROM usable GROUP BY window_start, date, owner
    UNION ALL SELECT 'day', date, NULL, NULL, count(*) FROM usable GROUP BY window_start, date
    UNION ALL SELECT 'total', NULL, NULL, NULL, count(*) FROM usable GROUP BY window_start
)
SELECT level, date, owner, repo_name, sum(n)::BIGINT AS events_count, count(*) AS active_hours,
    max(n) AS peak_hour_events
FROM hourly GROUP BY ALL
