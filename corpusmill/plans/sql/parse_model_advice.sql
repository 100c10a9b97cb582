SELECT advice_id, advice IS NOT NULL AS parsed,
    CASE
        WHEN model IN ('logreg', 'logreg_balanced', 'svm', 'nb') THEN model
        WHEN parsed AND stage = 'training' THEN 'logreg_balanced'
        WHEN NOT parsed AND 100 * max_class_size > 305 * min_class_size THEN 'logreg_balanced'
        ELSE 'logreg'
    END AS model_key,
    CASE
        WHEN stage = 'training' THEN NULL
        WHEN json_type(advice, '$.seed_size') LIKE '%BIGINT' AND size >= 2 * n_classes THEN size
        ELSE greatest(5 * n_classes, 50)
    END AS seed_size
FROM (
    SELECT *, try_cast(regexp_extract(reply, '(?s)\{.*\}') AS JSON) AS advice,
        advice ->> 'model' AS model, try_cast(advice ->> 'seed_size' AS BIGINT) AS size
    FROM advisor_replies
)
