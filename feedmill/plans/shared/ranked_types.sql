-- All event types by their number of rows.
SELECT type AS label, row_number() OVER (ORDER BY count(*) DESC, type)::INT AS place, count(*) AS n
FROM repo_events WHERE type IS NOT NULL GROUP BY type
