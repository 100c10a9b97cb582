WITH forms AS (FROM {{cleaned_distinct_forms}}),
sizes AS (
    SELECT count(*) AS raw_rows, count(text) AS texts,
        (SELECT count(*) FROM {{clean_conservative}}) AS distinct_texts,
        (SELECT count(*) FROM {{clean_balanced}}) AS balanced,
        (SELECT count(*) FROM forms) AS distinct_forms,
        (SELECT count(*) FROM forms WHERE is_typical) AS typical_forms,
        (SELECT count(*) FROM forms WHERE is_typical AND length(text) >= 20) AS aggressive
    FROM raw_texts
), steps AS (
    SELECT *, unnest(['conservative', 'balanced', 'aggressive']) AS preset,
        unnest([distinct_texts, distinct_texts, distinct_forms]) AS after_copies,
        unnest([distinct_texts, balanced, typical_forms]) AS after_outliers,
        unnest([distinct_texts, balanced, aggressive]) AS kept_rows
    FROM sizes
)
SELECT preset, raw_rows, kept_rows, raw_rows - texts AS null_texts,
    texts - distinct_texts AS exact_copies, distinct_texts - after_copies AS near_copies,
    after_copies - after_outliers AS length_outliers, after_outliers - kept_rows AS too_short,
    coalesce(100 * (raw_rows - kept_rows) / nullif(raw_rows, 0), 0) AS removed_pct
FROM steps
