SELECT event_ts::DATE::TIMESTAMP AS window_start, window_start + INTERVAL 1 DAY AS window_end,
    window_start::DATE AS date, nullif(p.timezone, '') AS timezone, count(id) AS count
FROM {{stored_events}} LEFT JOIN {{profiles}} p USING (actor_login)
WHERE event_ts IS NOT NULL GROUP BY window_start, nullif(p.timezone, '')
