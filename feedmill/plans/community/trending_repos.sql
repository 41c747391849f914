WITH daily AS (
    SELECT event_ts::DATE AS date, repo_name, count(DISTINCT actor_login) AS stars
    FROM {{stored_events}}
    WHERE type = 'WatchEvent' AND actor_login IS NOT NULL AND repo_name IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
), grown AS (
    SELECT d.*, coalesce(p.stars, 0) AS previous_stars, d.stars - coalesce(p.stars, 0) AS growth
    FROM daily d LEFT JOIN daily p ON p.repo_name = d.repo_name AND p.date = d.date - 1
)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY growth DESC, stars DESC, repo_name)::INT AS place,
    repo_name, stars, previous_stars, growth
FROM grown WHERE growth > 0 QUALIFY place <= 10
