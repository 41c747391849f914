WITH sightings AS (
    SELECT *, row_number() OVER (PARTITION BY poller_id, id_number ORDER BY polled_at, poll_id) = 1 AS is_new
    FROM (SELECT DISTINCT poller_id, polled_at, poll_id, id_number FROM {{poll_elements}} WHERE id_number IS NOT NULL)
)
SELECT poll_id, poller_id, count(id_number) AS ids,
    count(*) FILTER (is_new) AS new_ids,
    count(*) FILTER (is_new AND id_number <= mark) AS skipped_ids,
    coalesce(min(id_number) > min(mark), false) AS possible_gap
FROM {{marked_polls}} LEFT JOIN sightings USING (poll_id, poller_id)
GROUP BY poll_id, poller_id
