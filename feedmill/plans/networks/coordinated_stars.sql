WITH stars AS (
    SELECT actor_login, repo_name, min(event_ts) AS star_ts FROM {{stored_events}}
    WHERE type = 'WatchEvent' GROUP BY ALL
)
SELECT a.actor_login AS actor_a, b.actor_login AS actor_b, count(*) AS repos,
    min(least(a.star_ts, b.star_ts)) AS first_ts
FROM stars a JOIN stars b USING (repo_name)
WHERE a.actor_login < b.actor_login AND abs(epoch_us(a.star_ts) - epoch_us(b.star_ts)) <= 60000000
GROUP BY ALL HAVING repos >= 3
