SELECT strategy, count(*) AS n_experiments, count(*) FILTER (is_best) AS n_best,
    avg(final_f1) AS mean_final_f1, stddev_samp(final_f1) AS std_final_f1,
    count(baseline) AS n_compared, avg(final_f1 - baseline) AS mean_gain,
    count(reached_at) AS n_reached, avg(saved_pct) AS mean_saved_pct
FROM (
    SELECT *,
        max(final_f1) FILTER (strategy = 'random') OVER (PARTITION BY experiment_id) AS baseline
    FROM {{active_learning_report}}
)
GROUP BY strategy
