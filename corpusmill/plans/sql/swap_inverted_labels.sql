WITH inverted AS (
    SELECT source, true AS found
    FROM labeled_texts
    WHERE label IN ('pos', 'neg') AND auto_label IN ('pos', 'neg')
    GROUP BY source
    HAVING count(*) FILTER (label <> auto_label) > count(*) FILTER (label = auto_label)
)
SELECT text_id, source, found IS NOT NULL AS source_inverted, label AS old_label,
    CASE WHEN found AND label = 'pos' THEN 'neg' WHEN found AND label = 'neg' THEN 'pos'
        ELSE label END AS label
FROM labeled_texts LEFT JOIN inverted USING (source)
