-- The good polls with their high-water mark.
SELECT *, last_value(head IGNORE NULLS) OVER (
    PARTITION BY poller_id ORDER BY polled_at, poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
) AS mark
FROM (
    SELECT *, try_cast(regexp_extract(page ->> '$[0].id', '^[0-9]{1,38}$') AS HUGEINT) AS head
    FROM {{polls}} WHERE page IS NOT NULL
)
