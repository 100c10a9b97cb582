SELECT model_name, true_label AS class_label,
    coalesce(n / nullif(n_predicted, 0), 0) AS "precision",
    coalesce(n / nullif(n_true, 0), 0) AS recall,
    coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
    n_true::BIGINT AS support
FROM (
    SELECT *, sum(n) OVER (PARTITION BY model_name, true_label) AS n_true,
        sum(n) OVER (PARTITION BY model_name, predicted_label) AS n_predicted
    FROM {{confusion_matrix}}
)
WHERE true_label = predicted_label
