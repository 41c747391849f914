SELECT 'rows' AS metric, NULL::VARCHAR AS item, count(*) AS n FROM repo_events
UNION ALL SELECT 'commits_count', NULL, coalesce(sum(len(commits)), 0)::BIGINT FROM repo_events
UNION ALL SELECT 'columns', name, cid + 1 FROM pragma_table_info('repo_events')
UNION ALL SELECT 'top_repos', label, n FROM {{ranked_repos}}
UNION ALL SELECT 'event_types', label, n FROM {{ranked_types}}
