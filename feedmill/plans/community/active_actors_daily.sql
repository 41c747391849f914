WITH visits AS {{active_days}}
SELECT v.date, count(*) AS active, count(*) FILTER (v.date = v.cohort_date) AS newcomers, count(y.date) AS retained,
    (SELECT count(DISTINCT actor_login) FROM visits w WHERE w.date BETWEEN v.date - 6 AND v.date) AS active_7d
FROM visits v LEFT JOIN visits y ON y.actor_login = v.actor_login AND y.date = v.date - 1
GROUP BY v.date
