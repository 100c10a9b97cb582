SELECT auto_label, row_number() OVER (PARTITION BY auto_label ORDER BY text_id)::INT AS rank,
    text_id, text
FROM labeled_texts
WHERE auto_label IN ('pos', 'neg', 'neutral', 'mixed') AND text IS NOT NULL AND confidence >= 0.85
QUALIFY rank <= 5
