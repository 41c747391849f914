WITH frames AS (
    SELECT DISTINCT topic, partition_no, msg_offset, timezone('UTC', ingest_ts) AS ingest_ts,
        ('0x' || hex(msg_value)[3:10])::BIGINT AS schema_id
    FROM avro_records WHERE octet_length(msg_value) >= 5 AND hex(msg_value)[1:2] = '00'
), versions AS (
    SELECT *, if(schema_version = max(schema_version) OVER (PARTITION BY event_type), 'newest', 'outdated') AS known_as
    FROM avro_schemas
)
SELECT ingest_ts::DATE AS date, schema_id, event_type, schema_version, coalesce(known_as, 'unregistered') AS standing,
    count(*) AS records, max(ingest_ts) AS last_seen
FROM frames LEFT JOIN versions USING (schema_id) GROUP BY ALL
