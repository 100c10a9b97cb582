SELECT row_id, text, label, n_copies, n_spellings
FROM raw_texts JOIN (
    SELECT min(row_id) AS row_id, count(*) AS n_copies, count(DISTINCT text) AS n_spellings
    FROM {{measured_texts}} WHERE text IS NOT NULL GROUP BY form
) USING (row_id)
