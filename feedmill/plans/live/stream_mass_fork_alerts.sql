WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM {{stored_events}}
    WHERE type = 'ForkEvent' AND repo_name IS NOT NULL AND actor_login IS NOT NULL AND event_ts IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, repo_name,
    count(DISTINCT actor_login) AS actors, min(event_ts) AS first_fork_ts, max(event_ts) AS last_fork_ts
FROM windowed GROUP BY window_start, repo_name HAVING actors >= 10
