WITH punctual AS (
    SELECT *, window_end + INTERVAL 10 MINUTE AS closes FROM {{counted_items}} WHERE clock IS NULL OR clock < closes
)
SELECT metric, window_start, window_end, group_key, count(item) AS n
FROM (SELECT * FROM punctual QUALIFY closes <= max(event_ts) OVER (PARTITION BY metric))
GROUP BY ALL
