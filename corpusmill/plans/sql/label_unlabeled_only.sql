SELECT *, confidence < 0.7 AS is_disputed
FROM (
    SELECT row_id, text, normalized.label IS NOT NULL AS was_labeled,
        coalesce(normalized.label, auto_label) AS auto_label,
        CASE WHEN was_labeled THEN 1 ELSE confidence END AS confidence
    FROM {{auto_label_texts}} JOIN {{normalize_labels}} AS normalized USING (row_id)
)
