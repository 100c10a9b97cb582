SELECT experiment_id, n_labeled,
    avg(accuracy) FILTER (strategy = 'entropy') AS entropy_accuracy,
    avg(f1) FILTER (strategy = 'entropy') AS entropy_f1,
    avg(accuracy) FILTER (strategy = 'margin') AS margin_accuracy,
    avg(f1) FILTER (strategy = 'margin') AS margin_f1,
    avg(accuracy) FILTER (strategy = 'random') AS random_accuracy,
    avg(f1) FILTER (strategy = 'random') AS random_f1
FROM (SELECT DISTINCT * FROM learning_histories)
GROUP BY experiment_id, n_labeled
