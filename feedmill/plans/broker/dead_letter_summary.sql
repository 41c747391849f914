SELECT ingest_ts::DATE AS date, if(doc IS NULL, 'unreadable', doc ->> '$.reason') AS reason,
    doc ->> '$.original.type' AS type, count(*) AS letters,
    count(DISTINCT nullif(doc ->> '$.original.id', '')) AS distinct_events
FROM {{records}}
WHERE topic = 'code_events_dlq' GROUP BY ALL
