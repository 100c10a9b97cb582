SELECT row_id, text, label, source, collected_at, n_copies, n_labels
FROM raw_texts JOIN (
    SELECT min(row_id) AS row_id, count(*) AS n_copies, count(DISTINCT label) AS n_labels
    FROM raw_texts WHERE text IS NOT NULL GROUP BY text
) USING (row_id)
