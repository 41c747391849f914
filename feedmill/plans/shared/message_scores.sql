-- The lexicon score and label of every distinct commit message and rated message.
WITH messages AS (
    SELECT unnest(commits).message AS message FROM repo_events
    UNION SELECT message FROM commit_labels
), tokens AS (
    SELECT message, unnest(regexp_extract_all(lower(message), '\pL+')) AS token FROM messages
), sums AS (
    SELECT message, coalesce(sum(valence), 0) AS s
    FROM messages LEFT JOIN tokens USING (message) LEFT JOIN sentiment_lexicon USING (token)
    GROUP BY message
)
SELECT message, s / sqrt(s * s + 15) AS compound,
    CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative' ELSE 'neutral' END AS mood
FROM sums
