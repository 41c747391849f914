WITH weights AS (
    SELECT repo_name, actor_login, count(DISTINCT sha) AS weight FROM {{commit_entries}}
    WHERE sha IS NOT NULL AND actor_login IS NOT NULL AND repo_name IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER heaviest AS place, sum(weight) OVER heaviest AS reached,
        sum(weight) OVER (PARTITION BY repo_name) AS total
    FROM weights WINDOW heaviest AS (PARTITION BY repo_name ORDER BY weight DESC, actor_login)
)
SELECT repo_name, count(*) AS contributors, sum(weight)::BIGINT AS commits, arg_min(actor_login, place) AS top_actor,
    max(weight) / sum(weight) AS top_share, min(place) FILTER (2 * reached >= total) AS key_people
FROM ranked GROUP BY repo_name
