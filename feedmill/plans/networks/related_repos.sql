WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY repo_name) AS audience
    FROM (
        SELECT DISTINCT repo_name, actor_login FROM repo_events
        WHERE type = 'WatchEvent' AND repo_name IS NOT NULL AND actor_login IS NOT NULL
    )
), pairs AS (
    SELECT a.repo_name, b.repo_name AS related_repo, count(*) AS shared_actors,
        count(*) / (max(a.audience) + max(b.audience) - count(*)) AS similarity
    FROM audiences a JOIN audiences b USING (actor_login)
    WHERE a.repo_name != b.repo_name GROUP BY ALL HAVING shared_actors >= 2
)
SELECT repo_name, row_number() OVER (PARTITION BY repo_name ORDER BY similarity DESC, related_repo)::INT AS place,
    related_repo, shared_actors, similarity
FROM pairs QUALIFY place <= 5
