-- The repaired rows without near copies, and whether their length lies inside the 1.5 fences.
WITH first_rows AS (
    SELECT * FROM {{clean_conservative}}
    QUALIFY row_id = min(row_id) OVER (
        PARTITION BY trim(regexp_replace(lower(text), '[\pZ\t-\r\x85]+', ' ', 'g'), ' ')
    )
)
SELECT *, length(text) BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_typical
FROM (
    SELECT *, quantile_cont(length(text), 0.25) OVER () AS q1,
        quantile_cont(length(text), 0.75) OVER () AS q3
    FROM first_rows
)
