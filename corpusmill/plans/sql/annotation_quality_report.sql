WITH one_source AS (SELECT '' AS source, label, auto_label, confidence FROM labeled_texts),
overall AS (WITH labeled_texts AS (FROM one_source) FROM {{agreement_by_source}}),
classes AS (
    SELECT auto_label, count(*) AS n FROM one_source WHERE auto_label IS NOT NULL GROUP BY ALL
)
SELECT count(*) AS total, count(label = auto_label) AS n_pairs,
    coalesce(avg((label = auto_label)::INT), 0) AS agreement, (SELECT kappa FROM overall) AS kappa,
    avg(confidence) AS confidence_mean, quantile_cont(confidence, 0.5) AS confidence_median,
    stddev_samp(confidence) AS confidence_std, count(*) FILTER (confidence < 0.7) AS disputed_count,
    coalesce(disputed_count / nullif(total, 0), 0) AS disputed_share,
    (SELECT coalesce(list(auto_label ORDER BY auto_label), []) FROM classes) AS auto_labels,
    (SELECT coalesce(list(n ORDER BY auto_label), []) FROM classes) AS auto_label_counts
FROM one_source
