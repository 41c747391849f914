WITH moods (mood) AS (VALUES ('positive'), ('negative'), ('neutral')), pairs AS (
    SELECT label_id, sentiment AS rated, coalesce(mood, 'neutral') AS scored
    FROM commit_labels LEFT JOIN {{message_scores}} USING (message)
)
SELECT rated, scored, count(label_id) AS messages,
    count(label_id) / nullif(sum(count(label_id)) OVER (PARTITION BY rated), 0) AS rated_share
FROM (SELECT a.mood AS rated, b.mood AS scored FROM moods a, moods b) LEFT JOIN pairs USING (rated, scored)
GROUP BY rated, scored
