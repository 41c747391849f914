SELECT topic, partition_no, msg_offset,
    (coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0) + coalesce(list_sum(list_transform(
        headers, lambda item: coalesce(strlen(item.key), 0) + coalesce(octet_length(item.value), 0))), 0)
    )::BIGINT AS record_bytes,
    CASE WHEN NOT regexp_full_match(topic, '[A-Za-z0-9._-]{1,249}') THEN 'bad_topic'
        WHEN record_bytes > 16384 THEN 'too_large' ELSE 'sent' END AS outcome,
    CASE WHEN outcome != 'sent' THEN 'kafka_produce_failed' END AS reason,
    sha256(msg_value) AS value_sha256
FROM {{records}} WHERE on_event_topic
