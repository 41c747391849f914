WITH entries AS {{commit_entries}}, tokens AS (
    SELECT message, unnest(words) AS token, generate_subscripts(words, 1) AS token_no
    FROM (SELECT DISTINCT message, regexp_extract_all(lower(message), '\pL+') AS words FROM entries)
), in_context AS (
    SELECT message, token,
        lag(token) OVER reading IN ('very', 'really', 'extremely', 'so', 'totally') AS intensified,
        bool_or(token IN ('not', 'never', 'without', 't'))
            OVER (reading ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS negated
    FROM tokens WINDOW reading AS (PARTITION BY message ORDER BY token_no)
), sums AS (
    SELECT message,
        round(sum((valence + if(intensified, sign(valence) * 0.293, 0)) * if(negated, -0.74, 1)), 6) AS base
    FROM in_context JOIN sentiment_lexicon USING (token) GROUP BY message
), exclaimed AS (
    SELECT id, commit_pos,
        coalesce(base + sign(base) * 0.292 * least(len(message) - len(replace(message, '!', '')), 4), 0) AS s
    FROM entries LEFT JOIN sums USING (message)
)
SELECT id, commit_pos, s / sqrt(s * s + 15) AS compound,
    CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM exclaimed
