WITH earlier AS (FROM {{detect_quality_issues}}),
kept AS (FROM {{clean_aggressive}}),
later AS (WITH raw_texts AS (FROM kept) FROM {{detect_quality_issues}})
SELECT metric, earlier.value AS value_before, later.value AS value_after,
    value_after - value_before AS difference,
    coalesce(100 * difference / nullif(value_before, 0), 0) AS change_pct
FROM earlier JOIN later USING (metric)
WHERE metric IN (
    'total_rows', 'duplicates', 'near_duplicates', 'length_outliers', 'empty_texts',
    'encoding_issues', 'short_texts', 'imbalance_ratio'
)
