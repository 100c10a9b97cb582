WITH first_rows AS (
    SELECT row_id, coalesce(text, '') AS text, class_label AS label, coalesce(source, '') AS source,
        coalesce(collected_at, '') AS collected_at, coalesce(chars, 0) AS chars, words
    FROM {{measured_texts}} AS stored
    QUALIFY row_id = min(row_id) OVER (PARTITION BY coalesce(stored.text, ''))
)
SELECT row_id, text, label, source, collected_at
FROM (SELECT *, avg(chars) OVER () AS mean, stddev_samp(chars) OVER () AS std FROM first_rows)
WHERE words > 0 AND (coalesce(std, 0) = 0 OR abs(chars - mean) <= 3 * std)
