SELECT row_id,
    CASE WHEN p + q = 0 THEN 'neutral' WHEN p > q THEN 'pos' WHEN q > p THEN 'neg'
        ELSE 'mixed' END AS auto_label,
    coalesce(greatest(p, q) / nullif(p + q, 0), 0.5) AS confidence, confidence < 0.7 AS is_disputed
FROM (
    SELECT row_id, regexp_extract_all(lower(substring(text, 1, 500)), '[a-z]+') AS words,
        len(list_filter(words, lambda word: word IN ('good', 'great', 'lovely'))) AS p,
        len(list_filter(words, lambda word: word IN ('bad', 'awful', 'dull'))) AS q
    FROM raw_texts WHERE text IS NOT NULL
)
