SELECT id, type, actor_login, repo_name, len(commits)::INT AS commit_count, event_ts,
    event_ts::DATE AS date, ingest_ts
FROM {{valid_records}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts, topic, partition_no, msg_offset) = 1
