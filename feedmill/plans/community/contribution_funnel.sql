WITH stars AS (
    SELECT actor_login, repo_name, min(event_ts) AS star_ts FROM repo_events
    WHERE type = 'WatchEvent' AND actor_login IS NOT NULL AND repo_name IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
), forks AS (
    SELECT actor_login, repo_name, min(event_ts) AS fork_ts FROM repo_events JOIN stars USING (actor_login, repo_name)
    WHERE type = 'ForkEvent' AND event_ts >= star_ts GROUP BY ALL
), pulls AS (
    SELECT actor_login, repo_name, min(event_ts) AS pull_ts FROM repo_events JOIN forks USING (actor_login, repo_name)
    WHERE type = 'PullRequestEvent' AND event_ts >= fork_ts GROUP BY ALL
)
SELECT repo_name, count(*) AS starred, count(fork_ts) AS forked, count(pull_ts) AS contributed
FROM stars LEFT JOIN forks USING (actor_login, repo_name) LEFT JOIN pulls USING (actor_login, repo_name)
GROUP BY repo_name
