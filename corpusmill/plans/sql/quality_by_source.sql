SELECT source, count(*) AS total_rows, count(*) - count(text) AS missing_texts,
    count(text) - count(DISTINCT text) AS duplicates,
    count(DISTINCT text) - count(DISTINCT form) AS near_duplicates,
    count(*) FILTER (chars < q1 - 1.5 * (q3 - q1) OR chars > q3 + 1.5 * (q3 - q1))
        AS length_outliers,
    count(*) FILTER (words = 0) AS empty_texts, count(*) FILTER (chars < 20) AS short_texts,
    count(*) FILTER (chars > 5000) AS long_texts, count(*) FILTER (noisy) AS encoding_issues,
    avg(chars) AS length_mean, quantile_cont(chars, 0.5) AS length_median,
    coalesce(max(class_size) / min(class_size), 1) AS imbalance_ratio
FROM (
    SELECT *, quantile_cont(chars, 0.25) OVER (PARTITION BY source) AS q1,
        quantile_cont(chars, 0.75) OVER (PARTITION BY source) AS q3,
        nullif(count(label) OVER (PARTITION BY source, label), 0) AS class_size
    FROM {{measured_texts}}
)
GROUP BY source
