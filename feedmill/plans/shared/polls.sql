-- All polls, with the `page` of those that are good.
SELECT * REPLACE (timezone('UTC', polled_at) AS polled_at),
    CASE WHEN http_status = 200 AND try(json_type(body)) = 'ARRAY' THEN body END AS page
FROM feed_polls
