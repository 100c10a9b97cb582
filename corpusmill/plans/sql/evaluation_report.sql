SELECT model_name, sum(support)::BIGINT AS test_size, count(*)::INT AS n_classes,
    sum(recall * support) / test_size AS accuracy, avg("precision") AS precision_macro,
    avg(recall) AS recall_macro, avg(f1) AS f1_macro, sum(f1 * support) / test_size AS f1_weighted
FROM {{per_class_report}}
GROUP BY model_name
