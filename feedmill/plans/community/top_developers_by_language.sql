WITH developers AS (
    SELECT main_language, actor_login, count(DISTINCT sha) AS commits, count(DISTINCT repo_name) AS repos
    FROM {{commit_entries}} JOIN {{latest_snapshots}} USING (repo_name) LEFT JOIN {{profiles}} USING (actor_login)
    WHERE sha IS NOT NULL AND actor_login IS NOT NULL AND main_language IS NOT NULL
        AND account_kind IS DISTINCT FROM 'bot'
    GROUP BY ALL
)
SELECT main_language,
    row_number() OVER (PARTITION BY main_language ORDER BY commits DESC, actor_login)::INT AS place,
    actor_login, commits, repos
FROM developers QUALIFY place <= 10
