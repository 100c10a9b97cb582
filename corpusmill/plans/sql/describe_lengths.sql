WITH texts AS (FROM {{measured_texts}})
SELECT measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS minimum,
    quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
    max(v) AS maximum
FROM (VALUES ('chars'), ('words')) AS measures (measure)
LEFT JOIN (
    SELECT 'chars' AS measure, chars AS v FROM texts UNION ALL SELECT 'words', words FROM texts
) USING (measure)
GROUP BY measure
