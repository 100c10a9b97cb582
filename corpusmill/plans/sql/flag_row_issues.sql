SELECT row_id, text IS NULL AS is_missing,
    coalesce(words = 0, false) AS is_blank,
    coalesce(chars < 20, false) AS is_short,
    coalesce(chars > 5000, false) AS is_long,
    coalesce(chars < q1 - 1.5 * (q3 - q1) OR chars > q3 + 1.5 * (q3 - q1), false) AS is_outlier,
    coalesce(noisy, false) AS has_noise,
    text IS NOT NULL AND row_id > first_of_text AS is_duplicate,
    text IS NOT NULL AND row_id = first_of_text AND row_id > first_of_form AS is_near_duplicate
FROM (
    SELECT *, quantile_cont(chars, 0.25) OVER () AS q1, quantile_cont(chars, 0.75) OVER () AS q3,
        min(row_id) OVER (PARTITION BY text) AS first_of_text,
        min(row_id) OVER (PARTITION BY form) AS first_of_form
    FROM {{measured_texts}}
)
