SELECT row_id, text, label, source, collected_at
FROM {{clean_conservative}}
WHERE length(text) >= 20
QUALIFY row_id = min(row_id) OVER (PARTITION BY regexp_extract_all(lower(text), '[^\pZ\t-\r\x85]+'))
