WITH usable AS (
    SELECT * FROM {{stored_events}}
    WHERE actor_login IS NOT NULL AND repo_name IS NOT NULL AND event_ts IS NOT NULL
)
SELECT f.actor_login, f.repo_name, f.event_ts AS fork_ts, min(p.event_ts) AS pull_ts,
    (epoch_us(min(p.event_ts)) - epoch_us(f.event_ts)) // 1000000 AS wait_seconds
FROM usable f LEFT JOIN usable p
    ON p.type = 'PullRequestEvent' AND p.actor_login = f.actor_login AND p.repo_name = f.repo_name
    AND p.event_ts BETWEEN f.event_ts AND f.event_ts + INTERVAL 24 HOUR
WHERE f.type = 'ForkEvent' GROUP BY f.actor_login, f.repo_name, f.event_ts
