SELECT date_trunc('hour', event_ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    window_start::DATE AS date, repo_name,
    count(id) FILTER (NOT is_late) AS events_count, count(*) FILTER (is_late) AS dropped_rows
FROM {{clocked_events}}
WHERE date_trunc('hour', event_ts) + INTERVAL 70 MINUTE <= (SELECT max(event_ts) FROM {{stored_events}})
GROUP BY ALL
