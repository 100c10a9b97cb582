SELECT source, collected_on, count(*) AS n_rows, count(label) AS n_labeled,
    count(*) - count(text) AS n_missing, count(*) FILTER (words = 0) AS n_blank,
    count(*) FILTER (chars < 20) AS n_short, count(*) FILTER (chars > 5000) AS n_long,
    count(*) FILTER (noisy) AS n_noisy, avg(chars) AS avg_chars
FROM {{measured_texts}} JOIN {{utc_days}} USING (row_id)
GROUP BY source, collected_on
