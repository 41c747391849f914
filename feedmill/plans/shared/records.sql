-- Each broker record once, with its value as `doc` if that is exactly one JSON object.
SELECT * EXCLUDE (body), CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc
FROM (
    SELECT DISTINCT * REPLACE (timezone('UTC', ingest_ts) AS ingest_ts),
        regexp_full_match(topic, 'code_events\.[^.]+') AS on_event_topic,
        try(decode(msg_value)) AS body
    FROM topic_records
)
