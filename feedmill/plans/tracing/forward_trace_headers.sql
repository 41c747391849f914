-- All columns but the new traceparent.
SELECT topic, partition_no, msg_offset,
    array_to_string(list_sort(list_distinct(
        list_append(list_transform(headers, lambda h: h.key), 'traceparent'))), ',') AS header_keys,
    trace_id AS inherited_trace_id
FROM {{records}}, {{trace_context}}
WHERE on_event_topic
