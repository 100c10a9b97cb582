WITH scored AS (SELECT row_id AS id, term_ranks, weights FROM {{tfidf_for_new_texts}}),
features AS (
    SELECT id, term, weight
    FROM (SELECT id, unnest(term_ranks) AS rank, unnest(weights) AS weight FROM scored)
    JOIN {{vocabulary_idf}} USING (rank)
)
SELECT id AS row_id, class_label AS auto_label, probability AS confidence,
    probability < 0.7 AS is_disputed
FROM {{naive_bayes_probabilities}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY probability DESC, class_label) = 1
