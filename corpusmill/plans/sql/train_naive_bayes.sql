WITH scored AS (SELECT text_id AS id FROM labeled_texts WHERE text IS NOT NULL),
features AS (SELECT text_id AS id, term, weight FROM {{tfidf_weights}})
SELECT id AS text_id, class_label, probability FROM {{naive_bayes_probabilities}}
