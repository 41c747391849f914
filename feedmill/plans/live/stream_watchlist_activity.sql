WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, lower(repo_name) AS repo_name, type, event_ts FROM repo_events
), concerns AS (
    SELECT DISTINCT team_id, row_no, e.repo_name, type, timezone('UTC', event_ts) AS moment
    FROM numbered e JOIN watchlists w ON e.repo_name = lower(w.repo_name)
    WHERE added_at <= event_ts AND (removed_at IS NULL OR removed_at > event_ts)
)
SELECT team_id, repo_name, moment::DATE AS date, count(*) AS events,
    count(*) FILTER (type = 'PushEvent') AS pushes, count(*) FILTER (type = 'ReleaseEvent') AS releases,
    count(*) FILTER (type = 'IssuesEvent') AS issues, max(moment) AS last_event_ts
FROM concerns GROUP BY ALL
