SELECT row_id, text, label, source, collected_at, coalesce(auto_label, 'pos') AS auto_label,
    coalesce(confidence, 0) AS confidence, coalesce(is_disputed, true) AS is_disputed
FROM raw_texts LEFT JOIN {{stream_auto_label}} USING (row_id)
