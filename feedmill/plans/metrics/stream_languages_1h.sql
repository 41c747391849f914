WITH history AS (
    SELECT repo_name, timezone('UTC', fetched_at) AS since, main_language FROM repo_snapshots
    QUALIFY row_number() OVER (PARTITION BY repo_name, fetched_at ORDER BY snapshot_id DESC) = 1
)
SELECT date_trunc('hour', event_ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    window_start::DATE AS date, main_language, count(*) AS commits
FROM {{commit_entries}} c ASOF LEFT JOIN history h ON c.repo_name = h.repo_name AND event_ts >= since
WHERE event_ts IS NOT NULL AND message IS NOT NULL GROUP BY window_start, main_language
