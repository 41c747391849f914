WITH RECURSIVE parents AS (SELECT repo_name, fork_of FROM {{latest_snapshots}}), descent AS (
    SELECT name, name AS root_repo, 0 AS depth
    FROM (
        SELECT coalesce(fork_of, repo_name) AS name FROM parents
        EXCEPT SELECT repo_name FROM parents WHERE fork_of IS NOT NULL
    )
    UNION ALL
    SELECT repo_name, root_repo, depth + 1 FROM descent JOIN parents ON fork_of = name
), activity AS (
    SELECT root_repo, count(repo_name) AS network_events
    FROM descent LEFT JOIN repo_events ON repo_name = name GROUP BY root_repo
)
SELECT repo_name, root_repo, depth, network_events
FROM parents LEFT JOIN descent ON name = repo_name LEFT JOIN activity USING (root_repo)
