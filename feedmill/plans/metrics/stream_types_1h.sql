SELECT date_trunc('hour', event_ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    window_start::DATE AS date, type, count(id) AS count
FROM {{stored_events}}
WHERE event_ts IS NOT NULL GROUP BY window_start, type
