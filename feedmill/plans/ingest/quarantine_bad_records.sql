-- All columns but the time of rejection.
SELECT topic, partition_no, msg_offset, flaw AS reason, hex(msg_value) AS original_hex
FROM {{records}}, {{event_fields}}
WHERE on_event_topic AND flaw IS NOT NULL
