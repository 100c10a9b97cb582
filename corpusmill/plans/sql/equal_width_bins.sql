-- Bins of the enclosing statement's "plotted" (series, v, bins), empty ones included.
WITH ranges AS (
    SELECT series, bins, CASE WHEN min(v) = max(v) THEN 0.5 ELSE 0 END::DOUBLE AS padding,
        min(v) - padding AS lo, max(v) + padding AS hi
    FROM plotted GROUP BY series, bins
), placed AS (
    SELECT series, v, least(floor((v - lo) * bins / (hi - lo)), bins - 1)::INT AS bin
    FROM plotted JOIN ranges USING (series, bins)
)
SELECT series, bin, lo + bin * (hi - lo) / bins AS bin_start,
    lo + (bin + 1) * (hi - lo) / bins AS bin_end, count(v) AS n, list(v) AS members
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM ranges) LEFT JOIN placed USING (series, bin)
GROUP BY series, bin, lo, hi, bins
