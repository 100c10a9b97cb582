SELECT text_id, text, coalesce(new.label, old.label) AS label,
    coalesce(new.auto_label, old.auto_label) AS auto_label,
    coalesce(new.confidence, old.confidence) AS confidence,
    coalesce(new.confidence, old.confidence, 1) < 0.7 AS is_disputed,
    n_reviews IS NOT NULL AS reviewed
FROM labeled_texts AS old LEFT JOIN {{stream_review_upsert}} AS new USING (text_id)
