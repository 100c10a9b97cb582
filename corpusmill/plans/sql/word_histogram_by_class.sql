WITH plotted AS (
    SELECT coalesce(class_label, 'unlabeled') AS series, 40 AS bins, least(words, 600) AS v
    FROM {{measured_texts}} WHERE text IS NOT NULL
)
SELECT series AS class_label, bin, bin_start, bin_end, n FROM {{equal_width_bins}}
