WITH records AS (
    SELECT hub_row_id, 'hf:' || locator AS source,
        try_cast(record_json AS JSON) ->> ('/' || text_column) AS stated_text,
        try_cast(record_json AS JSON) -> ('/' || label_column) AS stated_label,
        list_filter(features, lambda f: f.name = label_column)[1].class_names AS class_names
    FROM hub_rows
    JOIN source_specs USING (source_id)
    JOIN {{detect_source_columns}} USING (source_id)
    WHERE loadable AND hub_rows.split_name = coalesce(source_specs.split_name, 'train')
)
SELECT hub_row_id,
    regexp_replace(stated_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text,
    CASE
        WHEN class_names IS NULL THEN stated_label ->> '$'
        WHEN regexp_full_match(stated_label, '[0-9]{1,9}') THEN class_names[stated_label::INT + 1]
    END AS label,
    source
FROM records WHERE text <> ''
