WITH layouts AS (
    SELECT source_id, [f.name FOR f IN features] AS names,
        [f.name FOR f IN features IF f.dtype = 'string'][1] AS first_string, text_field, label_field
    FROM source_specs WHERE lower(source_type) = 'hf_dataset'
), detected AS (
    SELECT source_id, names,
        coalesce(text_field, list_filter(
            ['text', 'sentence', 'content', 'review', 'article', 'body'],
            lambda name: list_contains(names, name)
        )[1], first_string) AS text_column,
        coalesce(label_field, list_filter(
            ['label', 'category', 'class', 'target', 'sentiment'],
            lambda name: list_contains(names, name)
        )[1], first_string) AS label_column
    FROM layouts
)
SELECT source_id, text_column, label_column,
    coalesce(list_contains(names, text_column)
        AND (label_column IS NULL OR list_contains(names, label_column)), false) AS loadable,
    count(hub_row_id) AS n_records,
    count(try_cast(record_json AS JSON) ->> ('/' || text_column)) AS n_with_text,
    count(try_cast(record_json AS JSON) ->> ('/' || label_column)) AS n_with_label
FROM detected LEFT JOIN hub_rows USING (source_id)
GROUP BY source_id, names, text_column, label_column
