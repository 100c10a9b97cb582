WITH texts AS (
    SELECT hub_row_id, source_id, text, label,
        CASE WHEN max_rows > 0 THEN max_rows ELSE 5000 END AS cap,
        count(DISTINCT label) OVER (PARTITION BY source_id) AS n_classes,
        row_number() OVER (PARTITION BY source_id, label ORDER BY hub_row_id) AS place
    FROM {{load_hub_datasets}} JOIN hub_rows USING (hub_row_id) JOIN source_specs USING (source_id)
)
SELECT hub_row_id, source_id, text, label
FROM (SELECT *, label IS NOT NULL AND place * n_classes <= cap AS is_taken FROM texts)
QUALIFY is_taken
    OR label IS NULL AND place <= cap - sum(is_taken::INT) OVER (PARTITION BY source_id)
