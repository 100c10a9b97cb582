SELECT row_id, repaired.text, normalized.label, source, collected_at
FROM raw_texts
JOIN {{clean_text_noise}} AS repaired USING (row_id)
JOIN {{normalize_labels}} AS normalized USING (row_id)
WHERE repaired.text IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY repaired.text)
