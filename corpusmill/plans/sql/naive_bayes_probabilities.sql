-- Class probabilities for the enclosing statement's "scored" (id), "features" (id, term, weight).
WITH examples AS (
    SELECT text_id, auto_label AS class_label FROM labeled_texts
    WHERE text IS NOT NULL AND auto_label IS NOT NULL
), masses AS (
    SELECT class_label, term, sum(weight) AS mass
    FROM examples JOIN {{tfidf_weights}} USING (text_id) GROUP BY ALL
), classes AS (
    SELECT class_label, count(*) / sum(count(*)) OVER () AS prior,
        (SELECT coalesce(sum(mass), 0) FROM masses WHERE masses.class_label = examples.class_label)
            + (SELECT count(*) FROM {{vocabulary_idf}}) AS class_mass
    FROM examples GROUP BY class_label
), scores AS (
    SELECT id, class_label,
        ln(prior) + coalesce(sum(weight * ln((coalesce(mass, 0) + 1) / class_mass)), 0) AS score
    FROM (SELECT id, unnest((SELECT list(class_label) FROM classes)) AS class_label FROM scored)
    JOIN classes USING (class_label)
    LEFT JOIN features USING (id)
    LEFT JOIN masses USING (class_label, term)
    GROUP BY id, class_label, prior
)
SELECT id, class_label, odds / sum(odds) OVER (PARTITION BY id) AS probability
FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY id)) AS odds FROM scores)
