-- One row per element `doc` of a good poll, with its id as a number if it is usable.
SELECT *, try_cast(regexp_extract(doc ->> '$.id', '^[0-9]{1,38}$') AS HUGEINT) AS id_number
FROM (
    SELECT poll_id, poller_id, polled_at, mark, unnest(json_extract(page, '$[*]')) AS doc,
        (generate_subscripts(json_extract(page, '$[*]'), 1) - 1)::INT AS pos
    FROM {{marked_polls}}
)
