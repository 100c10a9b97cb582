WITH vocabulary AS (SELECT term, rank, idf FROM {{vocabulary_idf}}),
documents AS (SELECT row_id AS doc_id, text FROM {{clean_text_noise}} WHERE text IS NOT NULL),
cells AS (
    SELECT doc_id, n, rank, n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY doc_id)) AS weight
    FROM {{term_counts}} LEFT JOIN vocabulary USING (term)
)
SELECT doc_id AS row_id, coalesce(sum(n), 0)::BIGINT AS n_terms,
    coalesce(sum(n) FILTER (rank > 0), 0)::BIGINT AS n_known,
    coalesce(list(rank ORDER BY rank) FILTER (rank > 0), []) AS term_ranks,
    coalesce(list(weight ORDER BY rank) FILTER (rank > 0), []) AS weights
FROM documents LEFT JOIN cells USING (doc_id)
GROUP BY doc_id
