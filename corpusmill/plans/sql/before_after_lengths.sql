WITH plotted AS (
    SELECT series, 50 AS bins, least(length(text), 6000) AS v
    FROM (
        SELECT 'raw' AS series, text FROM raw_texts WHERE text IS NOT NULL
        UNION ALL SELECT 'cleaned', text FROM {{clean_aggressive}}
    )
)
SELECT series AS stage, bin, bin_start, bin_end, n FROM {{equal_width_bins}}
