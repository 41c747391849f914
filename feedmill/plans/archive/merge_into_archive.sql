WITH both_sides AS (
    SELECT false AS incoming, id, repo_name, event_ts, ingest_ts
    FROM {{stored_events}} WHERE id != '' AND event_ts IS NOT NULL
    UNION ALL SELECT true, id, repo_name, event_ts, ingest_ts FROM {{valid_records}}
)
SELECT id, repo_name, event_ts, ingest_ts,
    CASE WHEN NOT incoming THEN 'kept' WHEN bool_and(incoming) OVER (PARTITION BY id) THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM both_sides
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY ingest_ts DESC, incoming, event_ts DESC, repo_name DESC NULLS LAST
) = 1
