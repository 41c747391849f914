WITH first_copies AS (
    SELECT * FROM {{poll_elements}}, {{event_fields}}
    WHERE flaw IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY polled_at, poll_id, pos) = 1
), counts AS (
    SELECT date_trunc('hour', event_ts) AS window_start, repo_name, count(*) AS events_count
    FROM first_copies WHERE repo_name IS NOT NULL GROUP BY ALL
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY events_count DESC, repo_name)::INT AS place,
    repo_name, events_count
FROM counts QUALIFY place <= 10
