WITH plotted AS (
    SELECT unnest(['chars', 'chars_wide', 'words']) AS series, unnest([50, 60, 50]) AS bins,
        unnest([least(chars, 5000), least(chars, 8000), least(words, 800)]) AS v
    FROM {{measured_texts}} WHERE text IS NOT NULL
)
SELECT series AS chart, bin, bin_start, bin_end, n FROM {{equal_width_bins}}
