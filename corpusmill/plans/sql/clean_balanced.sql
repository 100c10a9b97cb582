SELECT row_id, text, label, source, collected_at
FROM (
    SELECT *, quantile_cont(length(text), 0.25) OVER () AS q1,
        quantile_cont(length(text), 0.75) OVER () AS q3
    FROM {{clean_conservative}}
)
WHERE length(text) BETWEEN q1 - 3 * (q3 - q1) AND q3 + 3 * (q3 - q1)
