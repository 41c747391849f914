WITH polled AS (
    SELECT doc ->> '$.id' AS id, min(polled_at) AS first_polled_at FROM {{poll_elements}} GROUP BY ALL
), log AS {{records}}, sent AS (
    SELECT doc ->> '$.id' AS id, count(*) AS n FROM log WHERE on_event_topic GROUP BY ALL
), failed AS (
    SELECT doc ->> '$.original.id' AS id, count(*) AS n FROM log WHERE topic = 'code_events_dlq' GROUP BY ALL
)
SELECT id, first_polled_at, coalesce(sent.n, 0) AS deliveries, coalesce(failed.n, 0) AS dead_letters,
    CASE WHEN sent.n > 0 THEN 'delivered' WHEN failed.n > 0 THEN 'dead_lettered'
        WHEN first_polled_at > ALL (SELECT ingest_ts FROM log) THEN 'pending' ELSE 'missing' END AS status
FROM polled LEFT JOIN sent USING (id) LEFT JOIN failed USING (id)
WHERE id != ''
