SELECT topic, partition_no, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER log - 1 AS missing, lag(ingest_ts) OVER log AS before_ts, ingest_ts AS after_ts
FROM {{records}}
WINDOW log AS (PARTITION BY topic, partition_no ORDER BY msg_offset)
QUALIFY missing > 0
