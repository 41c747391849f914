-- All columns but the JSON value, which is checked by reading it back.
SELECT id, 'code_events.' || coalesce(type, 'unknown') AS topic, coalesce(type, 'unknown') AS msg_key,
    strftime(event_ts, '%Y-%m-%dT%H:%M:%SZ') AS created_at
FROM {{stored_events}} WHERE id != ''
