SELECT date_trunc('hour', event_ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    window_start::DATE AS date, repo_name, count(message) AS commits
FROM {{commit_entries}}
WHERE event_ts IS NOT NULL GROUP BY window_start, repo_name
