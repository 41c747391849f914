WITH steps AS (
    SELECT repo_name, CASE WHEN type LIKE 'Issue%' THEN 'issue' ELSE 'pull_request' END AS kind,
        try_cast(doc ->> '$.payload.number' AS BIGINT) AS item_number, event_ts, actor_login,
        type IN ('IssueCommentEvent', 'PullRequestReviewEvent') AS responds, doc ->> '$.payload.action' AS action
    FROM {{valid_records}}
    WHERE type IN ('IssuesEvent', 'IssueCommentEvent', 'PullRequestEvent', 'PullRequestReviewEvent')
        AND repo_name IS NOT NULL AND regexp_full_match(doc ->> '$.payload.number', '[0-9]{1,18}')
), openings AS (
    SELECT repo_name, kind, item_number, actor_login AS author, event_ts AS opened_ts
    FROM steps WHERE NOT responds AND action = 'opened'
    QUALIFY row_number() OVER (PARTITION BY repo_name, kind, item_number ORDER BY event_ts, actor_login NULLS LAST) = 1
)
SELECT repo_name, kind, item_number, author, opened_ts,
    min(event_ts) FILTER (responds AND actor_login IS NOT NULL AND actor_login IS DISTINCT FROM author) AS response_ts,
    min(event_ts) FILTER (NOT responds AND action = 'closed') AS closed_ts
FROM openings JOIN steps USING (repo_name, kind, item_number)
WHERE event_ts >= opened_ts GROUP BY ALL
