WITH zoned AS MATERIALIZED (
    SELECT actor_login, p.timezone AS zone_name FROM {{profiles}} p
    WHERE p.timezone IN (SELECT name FROM pg_timezone_names())
        AND regexp_matches(p.timezone, '^(Africa|America|Antarctica|Arctic|Asia|Atlantic|Australia|Europe|Indian|Pacific)/')
)
SELECT zone_name AS timezone, isodow(timezone(zone_name, event_ts))::INT AS local_weekday,
    hour(timezone(zone_name, event_ts))::INT AS local_hour, count(*) AS events, count(DISTINCT actor_login) AS actors
FROM repo_events JOIN zoned USING (actor_login)
WHERE event_ts IS NOT NULL GROUP BY ALL
