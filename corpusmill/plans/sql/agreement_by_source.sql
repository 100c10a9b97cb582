WITH pairs AS (FROM labeled_texts WHERE label IS NOT NULL AND auto_label IS NOT NULL),
given AS (SELECT source, label, count(*) AS n FROM pairs GROUP BY ALL),
found AS (SELECT source, auto_label, count(*) AS n FROM pairs GROUP BY ALL),
coincidences AS (
    SELECT given.source AS paired_source, sum(given.n * found.n) AS n_equal
    FROM given JOIN found ON label = auto_label AND given.source IS NOT DISTINCT FROM found.source
    GROUP BY ALL
), sources AS (
    SELECT source, count(*) AS total, count(label = auto_label) AS n_pairs,
        coalesce(avg((label = auto_label)::INT), 0) AS agreement,
        count(*) FILTER (confidence < 0.7) / count(*) AS disputed_share
    FROM labeled_texts GROUP BY source
)
SELECT source, total, n_pairs, agreement,
    (agreement - n_equal / n_pairs ** 2) / nullif(1 - n_equal / n_pairs ** 2, 0) AS kappa,
    disputed_share
FROM (
    SELECT sources.*, CASE WHEN n_pairs > 0 THEN coalesce(n_equal, 0) END AS n_equal
    FROM sources LEFT JOIN coincidences ON source IS NOT DISTINCT FROM paired_source
)
