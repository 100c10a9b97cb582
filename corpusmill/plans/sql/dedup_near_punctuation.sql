SELECT row_id, text, label, n_copies, n_spellings
FROM raw_texts JOIN (
    SELECT min(row_id) AS row_id, count(*) AS n_copies, count(DISTINCT text) AS n_spellings
    FROM raw_texts
    WHERE text IS NOT NULL
    GROUP BY regexp_extract_all(regexp_replace(lower(text), '\pP', '', 'g'), '[^\pZ\t-\r\x85]+')
) USING (row_id)
