-- The flat fields of the event in the outer column `doc`, and why it is not valid, if it is not.
SELECT doc ->> '$.id' AS id, doc ->> '$.type' AS type,
    doc ->> '$.actor.display_login' AS actor_login, doc ->> '$.repo.name' AS repo_name,
    json_extract(doc, '$.payload.commits[*]') AS commits,
    CASE WHEN regexp_full_match(doc ->> '$.created_at', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN timezone('UTC', try_cast(doc ->> '$.created_at' AS TIMESTAMPTZ)) END AS event_ts,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT'
            OR json_type(doc, '$.payload.commits') NOT IN ('ARRAY', 'NULL')
            OR len(list_filter(
                json_type(doc, ['$.actor', '$.repo', '$.payload'])
                    || json_type(doc, '$.payload.commits[*]')
                    || json_type(doc, '$.payload.commits[*].author'),
                lambda kind: kind NOT IN ('OBJECT', 'NULL'))) > 0
            THEN 'bad_json'
        WHEN coalesce(id, '') = '' THEN 'missing_id'
        WHEN event_ts IS NULL THEN 'bad_time'
    END AS flaw
