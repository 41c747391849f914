-- Stored events, and whether their hour had closed: ten minutes behind all earlier ticks of arrival.
SELECT *, coalesce(
    date_trunc('hour', event_ts) + INTERVAL 70 MINUTE <= max(event_ts) OVER (
        ORDER BY floor(epoch(ingest_ts) / 10) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), false) AS is_late
FROM {{stored_events}}
