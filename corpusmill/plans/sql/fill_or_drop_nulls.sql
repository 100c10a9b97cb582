SELECT 'drop' AS policy, row_id, text, label, source, collected_at
FROM raw_texts
WHERE text IS NOT NULL AND source IS NOT NULL AND collected_at IS NOT NULL
UNION ALL
SELECT 'fill', row_id, coalesce(text, ''), label, coalesce(source, ''), coalesce(collected_at, '')
FROM raw_texts
