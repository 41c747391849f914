-- One row per entry of a stored event's commit list.
SELECT * EXCLUDE (entry), entry.sha AS sha, entry.message AS message, entry.author.name AS author_name
FROM (
    SELECT * EXCLUDE (commits), unnest(commits) AS entry,
        (generate_subscripts(commits, 1) - 1)::INT AS commit_pos
    FROM {{stored_events}}
)
