WITH texts AS (FROM {{measured_texts}}),
classes AS (
    SELECT label, class_label, count(*) AS n FROM texts WHERE label IS NOT NULL GROUP BY ALL
),
figures AS (
    SELECT count(*) AS total_rows, count(text) - count(DISTINCT text) AS duplicates,
        count(DISTINCT text) - count(DISTINCT form) AS near_duplicates,
        avg(chars) AS length_mean, quantile_cont(chars, 0.5) AS length_median,
        min(chars) AS length_min, max(chars) AS length_max, stddev_samp(chars) AS length_std,
        quantile_cont(chars, 0.25) AS length_q1, quantile_cont(chars, 0.75) AS length_q3,
        length_q1 - 1.5 * (length_q3 - length_q1) AS iqr_lower,
        length_q3 + 1.5 * (length_q3 - length_q1) AS iqr_upper,
        (SELECT count(*) FROM {{flag_row_issues}} WHERE is_outlier) AS length_outliers,
        count(*) FILTER (words = 0) AS empty_texts, count(*) FILTER (chars < 20) AS short_texts,
        count(*) FILTER (chars > 5000) AS long_texts, count(*) FILTER (noisy) AS encoding_issues,
        (SELECT coalesce(max(n) / min(n), 1) FROM classes) AS imbalance_ratio
    FROM texts
), gaps AS (
    SELECT unnest(['text', 'source', 'collected_at']) AS item,
        count(*) - unnest([count(text), count(source), count(collected_at)]) AS n
    FROM texts
)
SELECT metric, '' AS item, value
FROM (SELECT COLUMNS(*)::DOUBLE FROM figures) UNPIVOT INCLUDE NULLS (value FOR metric IN (*))
UNION ALL SELECT 'missing', item, n FROM gaps WHERE n > 0
UNION ALL SELECT 'class_count', label, n FROM classes
UNION ALL SELECT 'inconsistent_label', label, n FROM classes WHERE label <> class_label
