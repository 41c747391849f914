WITH loaded AS (
    SELECT id, repo_name, event_ts, ingest_ts FROM {{stored_events}} WHERE id != '' AND event_ts IS NOT NULL
), states AS (
    SELECT false AS merged, * FROM loaded
    UNION ALL SELECT true, * FROM loaded
    UNION ALL SELECT true, id, repo_name, event_ts, ingest_ts FROM {{valid_records}}
), latest AS (
    SELECT * FROM states
    QUALIFY row_number() OVER (
        PARTITION BY merged, id ORDER BY ingest_ts DESC, event_ts DESC, repo_name DESC NULLS LAST
    ) = 1
)
SELECT date_trunc('hour', event_ts) AS window_start, repo_name,
    count(*) FILTER (NOT merged) AS initial_count, count(*) FILTER (merged) AS events_count
FROM latest GROUP BY ALL
