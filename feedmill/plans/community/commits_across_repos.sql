WITH sightings AS (
    SELECT *, first(repo_name) OVER (PARTITION BY sha ORDER BY event_ts, repo_name) AS origin_repo
    FROM {{commit_entries}} WHERE sha != '' AND repo_name IS NOT NULL AND event_ts IS NOT NULL
)
SELECT sha, count(DISTINCT repo_name) AS repos, origin_repo, min(event_ts) AS first_ts,
    min(event_ts) FILTER (repo_name != origin_repo) AS spread_ts
FROM sightings GROUP BY sha, origin_repo HAVING repos > 1
