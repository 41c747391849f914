-- The stored events with their instants as UTC wall-clock times.
SELECT * REPLACE (timezone('UTC', event_ts) AS event_ts, timezone('UTC', ingest_ts) AS ingest_ts)
FROM repo_events
