WITH baselines AS (
    SELECT experiment_id, arg_max(n_labeled, iteration) AS budget, arg_max(f1, iteration) AS goal
    FROM learning_histories WHERE strategy = 'random' GROUP BY experiment_id
)
SELECT experiment_id, strategy, arg_min(n_labeled, iteration) AS start_size,
    arg_max(n_labeled, iteration) AS final_size, arg_max(accuracy, iteration) AS final_accuracy,
    arg_max(f1, iteration) AS final_f1,
    arg_min(n_labeled, iteration) FILTER (f1 >= goal) AS reached_at,
    budget - reached_at AS saved, 100 * saved / budget AS saved_pct,
    row_number() OVER (PARTITION BY experiment_id ORDER BY final_f1 DESC, strategy) = 1 AS is_best
FROM learning_histories LEFT JOIN baselines USING (experiment_id)
GROUP BY experiment_id, strategy, budget
