WITH moments AS (
    SELECT actor_login, event_ts, count(*) AS n, coalesce(sum(len(commits)), 0) AS entries,
        event_ts > lag(event_ts) OVER (PARTITION BY actor_login ORDER BY event_ts) + INTERVAL 30 MINUTE AS opens
    FROM {{stored_events}}
    WHERE actor_login IS NOT NULL AND event_ts IS NOT NULL GROUP BY actor_login, event_ts
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY actor_login ORDER BY event_ts) AS session_no FROM moments
)
SELECT actor_login, min(event_ts) AS session_start, max(event_ts) AS session_end,
    sum(n)::BIGINT AS events, sum(entries)::BIGINT AS commits
FROM numbered GROUP BY actor_login, session_no
