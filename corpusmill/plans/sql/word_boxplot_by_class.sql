WITH texts AS (
    SELECT coalesce(class_label, 'unlabeled') AS class_label, words AS v
    FROM {{measured_texts}} WHERE text IS NOT NULL
), boxes AS (
    SELECT class_label, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3
    FROM texts GROUP BY class_label
), whiskers AS (
    SELECT class_label, q1, median, q3,
        least(q1, min(v) FILTER (v >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
        greatest(q3, max(v) FILTER (v <= q3 + 1.5 * (q3 - q1))) AS whisker_high
    FROM texts JOIN boxes USING (class_label) GROUP BY class_label, q1, median, q3
)
SELECT class_label, count(*) AS n, min(v) AS minimum, whisker_low, q1, median, q3, whisker_high,
    max(v) AS maximum, count(*) FILTER (v < whisker_low OR v > whisker_high) AS n_fliers
FROM texts JOIN whiskers USING (class_label)
GROUP BY class_label, whisker_low, q1, median, q3, whisker_high
