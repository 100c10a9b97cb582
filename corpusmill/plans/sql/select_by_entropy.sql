SELECT model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY round(entropy, 12) DESC, example_id)::INT
        AS rank,
    example_id, entropy
FROM (
    SELECT DISTINCT model_name, example_id,
        -list_sum([entry.p * ln(entry.p + 1e-10) FOR entry IN probs]) AS entropy
    FROM model_scores WHERE true_label IS NULL AND probs IS NOT NULL
)
QUALIFY rank <= 20
