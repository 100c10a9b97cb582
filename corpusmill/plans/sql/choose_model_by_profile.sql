SELECT sum(size)::BIGINT AS total, count(*)::INT AS n_classes, min(size) AS min_class_size,
    max(size) AS max_class_size, max(size) / min(size) AS imbalance,
    (sum(chars) // sum(size))::INT AS avg_text_len,
    CASE WHEN imbalance > 3.05 THEN 'logreg_balanced' ELSE 'logreg' END AS model_key,
    greatest(5 * n_classes, 50) AS seed_size
FROM (
    SELECT count(*) AS size, sum(length(text)) AS chars FROM labeled_texts
    WHERE text IS NOT NULL AND auto_label IS NOT NULL GROUP BY auto_label
)
HAVING count(*) > 0
