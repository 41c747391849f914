SELECT topic, field.key AS field_name,
    CASE WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(field.type)
        ELSE 'number' END AS json_kind,
    count(*) AS records, min(ingest_ts) AS first_seen, max(ingest_ts) AS last_seen,
    field.key IN ('commits', 'ref') AS in_schema
FROM {{records}}, json_each(doc -> '$.payload') AS field
WHERE on_event_topic AND json_type(doc, '$.payload') = 'OBJECT'
GROUP BY ALL
