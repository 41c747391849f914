WITH pushes AS (
    SELECT DISTINCT repo_name, event_ts, actor_login FROM {{stored_events}}
    WHERE type = 'PushEvent' AND repo_name IS NOT NULL AND event_ts IS NOT NULL AND actor_login IS NOT NULL
), successive AS (
    SELECT *, lag(actor_login) OVER (PARTITION BY repo_name ORDER BY event_ts, actor_login) AS from_actor FROM pushes
)
SELECT from_actor, actor_login AS to_actor, count(*) AS handoffs, count(DISTINCT repo_name) AS repos,
    max(event_ts) AS last_ts
FROM successive WHERE from_actor != actor_login GROUP BY ALL
