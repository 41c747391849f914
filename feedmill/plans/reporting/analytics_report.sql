WITH report AS (
    SELECT ['# Analytics Report', '', '## Summary', '',
            '- Rows: ' || (SELECT count(*) FROM repo_events),
            '- Columns: ' || (SELECT string_agg(name, ', ' ORDER BY cid) FROM pragma_table_info('repo_events')),
            '', '## Top Repositories']
        || (SELECT coalesce(list('- ' || label || ': ' || n ORDER BY place), []) FROM {{ranked_repos}})
        || ['', '## Event Types']
        || (SELECT coalesce(list('- ' || label || ': ' || n ORDER BY place), []) FROM {{ranked_types}})
        || [''] AS lines
)
SELECT generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM report
