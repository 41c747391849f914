WITH budgets AS (
    SELECT *, try_cast(regexp_extract(rate_remaining, '^[0-9]{1,12}$') AS BIGINT) AS remaining,
        try_cast(regexp_extract(rate_reset, '^[0-9]{1,12}$') AS BIGINT) AS renewal
    FROM {{polls}}
)
SELECT poller_id, date_trunc('hour', polled_at) AS window_start, count(*) AS polls,
    count(page) AS good_polls,
    count(*) FILTER (page IS NULL AND http_status IS DISTINCT FROM 304) AS failed_polls,
    min(remaining) AS min_remaining,
    coalesce(sum(greatest(renewal - floor(epoch(polled_at))::BIGINT + 1, 0))
        FILTER (http_status = 200 AND remaining <= 1 AND renewal IS NOT NULL), 0)::BIGINT AS wait_seconds
FROM budgets GROUP BY ALL
