SELECT row_id, raw_label, label, label IS DISTINCT FROM raw_label AS changed
FROM (
    SELECT row_id, label AS raw_label,
        CASE
            WHEN lower(label) IN ('positive', '1', 'true') THEN 'pos'
            WHEN lower(label) IN ('negative', '0', 'false') THEN 'neg'
            ELSE label
        END AS label
    FROM raw_texts
)
