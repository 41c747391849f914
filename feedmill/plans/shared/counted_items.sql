-- For each of the consumer's metrics, every event or commit with its window and key. `clock` is the
-- greatest event time in the ten-second ticks of arrival before its own.
WITH consumed AS MATERIALIZED (
    SELECT *, max(event_ts) OVER (
        ORDER BY floor(epoch(ingest_ts) / 10) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM {{valid_records}}
), entries AS MATERIALIZED (
    SELECT row_number() OVER () AS entry_no, event_ts, clock, repo_name, entry ->> '$.message' AS message
    FROM (SELECT event_ts, clock, repo_name, unnest(commits) AS entry FROM consumed)
), scores AS (
    SELECT entry_no, sum(valence) / sqrt(sum(valence) ** 2 + 15) AS score
    FROM (SELECT entry_no, unnest(regexp_extract_all(lower(message), '\pL+')) AS token FROM entries)
    JOIN sentiment_lexicon USING (token) GROUP BY entry_no
), counted (metric, span, event_ts, clock, group_key, item) AS (
    SELECT 'events_by_repo_1h', INTERVAL 1 HOUR, event_ts, clock, repo_name, id FROM consumed
    UNION ALL SELECT 'types_1h', INTERVAL 1 HOUR, event_ts, clock, type, id FROM consumed
    UNION ALL SELECT 'types_24h', INTERVAL 24 HOUR, event_ts, clock, type, id FROM consumed
    UNION ALL SELECT 'tz_24h', INTERVAL 24 HOUR, event_ts, clock, NULL, id FROM consumed
    UNION ALL SELECT 'commits_1h', INTERVAL 1 HOUR, event_ts, clock, repo_name, message FROM entries
    UNION ALL SELECT 'sentiment_1h', INTERVAL 1 HOUR, event_ts, clock,
        CASE WHEN score >= 0.05 THEN 'positive' WHEN score <= -0.05 THEN 'negative' ELSE 'neutral' END, message
    FROM entries LEFT JOIN scores USING (entry_no)
)
SELECT *, time_bucket(span, event_ts) AS window_start, time_bucket(span, event_ts) + span AS window_end FROM counted
