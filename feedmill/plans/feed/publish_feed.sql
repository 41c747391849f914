-- msg_value is equal as JSON, not as text.
SELECT poll_id, pos, doc ->> '$.id' AS id,
    'code_events.' || coalesce(doc ->> '$.type', 'unknown') AS topic,
    coalesce(doc ->> '$.type', 'unknown') AS msg_key, doc::VARCHAR AS msg_value
FROM {{poll_elements}}
WHERE id_number > coalesce(mark, -1)
