WITH visits AS {{active_days}}, grid AS (
    SELECT cohort_date, cohort_size,
        unnest(generate_series(0, (SELECT max(date) FROM visits) - cohort_date))::INT AS day_offset
    FROM (SELECT cohort_date, count(DISTINCT actor_login) AS cohort_size FROM visits GROUP BY cohort_date)
)
SELECT g.cohort_date, day_offset, cohort_size, count(actor_login) AS active, active / cohort_size AS retention
FROM grid g LEFT JOIN visits v ON v.cohort_date = g.cohort_date AND v.date = g.cohort_date + day_offset
GROUP BY g.cohort_date, day_offset, cohort_size
