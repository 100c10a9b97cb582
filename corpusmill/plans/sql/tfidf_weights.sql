SELECT text_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY text_id)) AS weight
FROM (
    SELECT text_id, term, counts.n * idf AS raw
    FROM {{labeled_term_counts}} AS counts JOIN {{vocabulary_idf}} USING (term)
)
