WITH checked AS (
    SELECT ingest_ts::DATE AS date, unnest(map_entries(MAP {
        'missing_id': coalesce(id, '') = '',
        'missing_type': type IS NULL,
        'missing_actor': actor_login IS NULL,
        'missing_repo': repo_name IS NULL,
        'missing_time': event_ts IS NULL,
        'future_time': event_ts > ingest_ts,
        'push_without_commits': type = 'PushEvent' AND coalesce(len(commits), 0) = 0,
        'missing_message': len(list_filter(commits, lambda entry: entry.message IS NULL)) > 0
    })) AS outcome
    FROM {{stored_events}}
)
SELECT date, outcome.key AS check_name, count(*) AS row_count, count(*) FILTER (outcome.value) AS failed,
    failed / row_count AS failed_share
FROM checked GROUP BY date, check_name
