SELECT * EXCLUDE (commits) FROM {{stored_events}}
WHERE id != ''
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY ingest_ts, event_ts NULLS LAST, repo_name NULLS LAST, type NULLS LAST, actor_login NULLS LAST
) = 1
