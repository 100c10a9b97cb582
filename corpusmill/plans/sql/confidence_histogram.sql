WITH plotted AS (
    SELECT 'all' AS series, 20 AS bins, confidence AS v
    FROM labeled_texts WHERE confidence IS NOT NULL
)
SELECT bin, bin_start, bin_end, n, len(list_filter(members, lambda v: v < 0.7)) AS n_disputed
FROM {{equal_width_bins}}
