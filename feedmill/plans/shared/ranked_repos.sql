-- The ten repositories with most rows.
SELECT repo_name AS label, row_number() OVER (ORDER BY count(*) DESC, repo_name)::INT AS place, count(*) AS n
FROM repo_events WHERE repo_name IS NOT NULL GROUP BY repo_name QUALIFY place <= 10
