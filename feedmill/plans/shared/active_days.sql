-- Each developer's active dates, with the first of them.
SELECT DISTINCT actor_login, event_ts::DATE AS date, min(event_ts::DATE) OVER (PARTITION BY actor_login) AS cohort_date
FROM {{stored_events}} WHERE actor_login IS NOT NULL AND event_ts IS NOT NULL
