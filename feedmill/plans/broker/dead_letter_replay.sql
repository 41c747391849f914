-- msg_value is equal as JSON, not as text.
WITH originals AS (
    SELECT ingest_ts, partition_no, msg_offset, r.doc ->> '$.reason' AS reason, r.doc -> '$.original' AS doc
    FROM {{records}} r WHERE topic = 'code_events_dlq'
)
SELECT id, 'code_events.' || coalesce(type, 'unknown') AS topic, reason,
    count(*) OVER (PARTITION BY id) AS letters, doc::VARCHAR AS msg_value
FROM originals, {{event_fields}}
WHERE flaw IS NULL AND id NOT IN (SELECT id FROM {{valid_records}})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_ts, partition_no, msg_offset) = 1
