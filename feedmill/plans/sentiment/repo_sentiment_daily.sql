WITH daily AS (
    SELECT repo_name, event_ts::DATE AS date, count(*) AS messages,
        count(*) FILTER (mood = 'positive') AS positives, count(*) FILTER (mood = 'negative') AS negatives
    FROM {{commit_entries}} JOIN {{message_scores}} USING (message)
    WHERE repo_name IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
)
SELECT d.*, sum(w.positives - w.negatives) / sum(w.messages) AS mood_7d
FROM daily d JOIN daily w ON w.repo_name = d.repo_name AND w.date BETWEEN d.date - 6 AND d.date
GROUP BY ALL
