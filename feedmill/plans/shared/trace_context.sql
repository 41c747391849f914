-- The parts of the last traceparent in the outer column `headers`; null unless it is well formed.
SELECT parts[2] AS trace_id, parts[3] AS span_id, parts[4] AS flags
FROM (
    SELECT CASE WHEN regexp_full_match(header, '00-[0-9a-f]{32}-[0-9a-f]{16}-[0-9a-f]{2}')
        AND NOT regexp_matches(header, '-(0{32}|0{16})-') THEN string_split(header, '-') END AS parts
    FROM (SELECT try(decode(list_filter(headers, lambda h: h.key = 'traceparent')[-1].value)) AS header)
)
