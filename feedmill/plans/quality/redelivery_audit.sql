SELECT id, count(*) AS copies, count(DISTINCT ingest_ts) AS arrivals, min(ingest_ts) AS first_ingest_ts,
    (epoch_us(max(ingest_ts)) - epoch_us(min(ingest_ts))) // 1000000 AS spread_seconds,
    count(DISTINCT (type, actor_login, repo_name, event_ts, commits)) > 1 AS conflicting
FROM {{stored_events}}
WHERE id != '' GROUP BY id HAVING copies > 1
