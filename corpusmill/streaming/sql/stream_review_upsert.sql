WITH targeted AS (
    SELECT review_id, choice, coalesce(
        (
            SELECT text_id FROM labeled_texts
            WHERE text_id = task_id AND (review_text IS NULL OR review_text = text)
        ),
        (SELECT min(text_id) FROM labeled_texts WHERE text = review_text)
    ) AS text_id
    FROM {{parse_review_exports}} WHERE choice IS NOT NULL
)
SELECT text_id, coalesce(label, arg_min(choice, review_id)) AS label,
    arg_max(choice, review_id) AS auto_label, 1::DOUBLE AS confidence, count(*) AS n_reviews,
    max(review_id) AS last_review_id
FROM labeled_texts JOIN targeted USING (text_id)
GROUP BY text_id, labeled_texts.label
