SELECT time_bucket(INTERVAL 30 SECOND, ingest_ts) AS interval_start, count(*) AS records,
    count(*) / 30 AS events_per_second, sum(count(*)) OVER (ORDER BY interval_start)::BIGINT AS events_processed
FROM {{records}}
WHERE on_event_topic GROUP BY interval_start
