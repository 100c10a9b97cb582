SELECT DISTINCT model_name, example_id,
    CASE WHEN true_label IS NULL AND rank IS NULL THEN 'pool' ELSE 'labeled' END AS membership,
    CASE WHEN true_label IS NOT NULL THEN 0 WHEN rank IS NOT NULL THEN 1 END AS added_in
FROM model_scores LEFT JOIN {{select_by_entropy}} USING (model_name, example_id)
