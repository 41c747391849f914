SELECT repo_name, count(*) AS events, count(*) FILTER (type = 'WatchEvent') AS stars,
    count(*) FILTER (type = 'ForkEvent') AS forks, coalesce(sum(len(commits)), 0)::BIGINT AS commits,
    min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
    first(actor_login ORDER BY event_ts DESC, actor_login NULLS LAST) AS last_actor
FROM {{stored_events}}
WHERE repo_name IS NOT NULL AND event_ts IS NOT NULL GROUP BY repo_name
