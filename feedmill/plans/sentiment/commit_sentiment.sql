SELECT id, commit_pos, sha, coalesce(compound, 0) AS compound, coalesce(mood, 'neutral') AS sentiment
FROM {{commit_entries}} LEFT JOIN {{message_scores}} USING (message)
