WITH leaks AS (
    SELECT repo_name, sha, ingest_ts, unnest(regexp_extract_all(
        message, '(?i:password|secret|token|api_key) *[=:] *[''"]?([A-Za-z0-9_-]{16,})', 1)) AS leaked
    FROM {{commit_entries}}
)
SELECT sha256(leaked) AS fingerprint, repo_name, count(DISTINCT sha) AS commits, min(ingest_ts) AS first_seen
FROM leaks GROUP BY ALL
