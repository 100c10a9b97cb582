WITH predictions AS (
    SELECT model_name, true_label, entry.label AS predicted_label
    FROM (SELECT *, unnest(probs) AS entry FROM model_scores WHERE true_label IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, example_id ORDER BY entry.p DESC, entry.label
    ) = 1
), classes AS (
    SELECT model_name, true_label AS name FROM predictions
    UNION SELECT model_name, predicted_label FROM predictions
)
SELECT model_name, true_label, predicted_label, coalesce(n, 0) AS n
FROM (SELECT model_name, name AS true_label FROM classes)
JOIN (SELECT model_name, name AS predicted_label FROM classes) USING (model_name)
LEFT JOIN (SELECT *, count(*) AS n FROM predictions GROUP BY ALL)
    USING (model_name, true_label, predicted_label)
