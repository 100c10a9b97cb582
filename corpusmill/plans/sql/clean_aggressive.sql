SELECT row_id, text, label, source, collected_at
FROM {{cleaned_distinct_forms}}
WHERE is_typical AND length(text) >= 20
