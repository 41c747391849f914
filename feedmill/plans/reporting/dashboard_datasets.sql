WITH minutes AS (
    SELECT strftime(event_ts, '%Y-%m-%dT%H:%M:00Z') AS label, count(*) AS n
    FROM {{stored_events}} WHERE event_ts IS NOT NULL GROUP BY ALL
), moods AS (
    SELECT mood, count(*) AS n FROM {{commit_entries}} JOIN {{message_scores}} USING (message) GROUP BY mood
)
SELECT 'top_repos' AS figure, * FROM {{ranked_repos}}
UNION ALL SELECT 'event_types', * FROM {{ranked_types}}
UNION ALL SELECT 'events_time_series', label, row_number() OVER (ORDER BY label)::INT, n FROM minutes
UNION ALL SELECT 'sentiment', mood, row_number() OVER (ORDER BY n DESC, mood)::INT, n FROM moods
