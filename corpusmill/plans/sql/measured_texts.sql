-- Every raw row with the measures of its text as stored.
SELECT raw_texts.*, normalized.label AS class_label, length(text) AS chars,
    len(regexp_extract_all(text, '[^\pZ\t-\r\x85]+')) AS words,
    trim(regexp_replace(lower(text), '[\pZ\t-\r\x85]+', ' ', 'g'), ' ') AS form,
    regexp_matches(text, '&([A-Za-z]+|#[0-9]+);|<[^>]{1,60}>') AS noisy
FROM raw_texts JOIN {{normalize_labels}} AS normalized USING (row_id)
