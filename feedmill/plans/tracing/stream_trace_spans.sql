SELECT topic, partition_no, msg_offset, 'process.event' AS span_name, id AS event_id, type AS event_type,
    repo_name AS repo, trace_id, span_id AS parent_span_id, regexp_matches(flags, '[13579bdf]$') AS sampled
FROM {{valid_records}}, {{trace_context}}
