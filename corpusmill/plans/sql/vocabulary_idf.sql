SELECT term, row_number() OVER (ORDER BY n DESC, term)::INT AS rank, n, doc_freq,
    ln((1 + (SELECT count(text) FROM labeled_texts)) / (1 + doc_freq)) + 1 AS idf
FROM (
    SELECT term, sum(n)::BIGINT AS n, count(*) AS doc_freq
    FROM {{labeled_term_counts}} GROUP BY term
)
QUALIFY rank <= 15000
