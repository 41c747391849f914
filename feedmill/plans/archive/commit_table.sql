SELECT id, repo_name, event_ts, event_ts::DATE AS date, commit_pos, sha, message, author_name
FROM {{commit_entries}}
