SELECT doc_id, term, count(*) AS n
FROM (
    SELECT doc_id, unnest([token, token || ' ' || follower]) AS term
    FROM (
        SELECT doc_id, unnest(tokens) AS token, unnest(tokens[2:]) AS follower
        FROM (SELECT *, regexp_extract_all(lower(text), '[\pL\pN_]{2,}') AS tokens FROM documents)
    )
)
WHERE term IS NOT NULL
GROUP BY doc_id, term
