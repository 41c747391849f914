WITH instants AS (
    SELECT doc ->> '$.repo.id' AS repo_id, repo_name, event_ts
    FROM {{valid_records}} WHERE repo_id != '' AND repo_name != ''
    QUALIFY row_number() OVER (PARTITION BY repo_id, event_ts ORDER BY ingest_ts DESC, repo_name DESC) = 1
), starts AS (
    SELECT * FROM instants
    QUALIFY repo_name IS DISTINCT FROM lag(repo_name) OVER (PARTITION BY repo_id ORDER BY event_ts)
)
SELECT repo_id, repo_name, event_ts AS valid_from,
    lead(event_ts) OVER (PARTITION BY repo_id ORDER BY event_ts) AS valid_to
FROM starts
