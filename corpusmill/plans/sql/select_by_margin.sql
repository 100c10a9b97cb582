SELECT model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY margin, example_id)::INT AS rank,
    example_id, margin
FROM (
    SELECT DISTINCT model_name, example_id, round(falling[1] - falling[2], 12) AS margin
    FROM (SELECT *, list_reverse_sort([entry.p FOR entry IN probs]) AS falling FROM model_scores)
    WHERE true_label IS NULL AND probs IS NOT NULL
)
QUALIFY rank <= 20
