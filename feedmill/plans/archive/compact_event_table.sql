-- All columns but the number of files.
SELECT event_ts::DATE AS date, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    coalesce(sum(len(commits)), 0)::BIGINT AS commit_entries,
    min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM {{stored_events}} GROUP BY ALL
