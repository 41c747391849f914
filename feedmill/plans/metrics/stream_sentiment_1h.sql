SELECT date_trunc('hour', event_ts) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
    window_start::DATE AS date, coalesce(mood, 'neutral') AS sentiment, count(message) AS count
FROM {{commit_entries}} LEFT JOIN {{message_scores}} USING (message)
WHERE event_ts IS NOT NULL GROUP BY window_start, sentiment
