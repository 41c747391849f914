WITH hourly AS (
    SELECT repo_name, date_trunc('hour', event_ts) AS window_start, count(*) AS n
    FROM {{stored_events}} WHERE repo_name IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
)
SELECT h.repo_name, h.window_start, h.n AS events, coalesce(sum(p.n), 0)::BIGINT AS previous_events
FROM hourly h LEFT JOIN hourly p ON p.repo_name = h.repo_name
    AND p.window_start >= h.window_start - INTERVAL 24 HOUR AND p.window_start < h.window_start
WHERE h.n >= 10 AND h.window_start >= (SELECT min(window_start) + INTERVAL 24 HOUR FROM hourly)
GROUP BY h.repo_name, h.window_start, h.n HAVING 24 * h.n >= 5 * previous_events
