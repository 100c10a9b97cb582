WITH merged AS (FROM {{import_reviews}}),
earlier AS (FROM {{annotation_quality_report}}),
later AS (WITH labeled_texts AS (FROM merged) FROM {{annotation_quality_report}})
SELECT 'before' AS stage, total, n_pairs, agreement, kappa, confidence_mean, disputed_count,
    0 AS n_reviewed, 0 AS n_corrected
FROM earlier
UNION ALL
SELECT 'after', total, n_pairs, agreement, kappa, confidence_mean, disputed_count,
    (SELECT count(*) FROM merged WHERE reviewed),
    (
        SELECT count(*) FROM merged JOIN labeled_texts USING (text_id)
        WHERE merged.auto_label IS DISTINCT FROM labeled_texts.auto_label
    )
FROM later
