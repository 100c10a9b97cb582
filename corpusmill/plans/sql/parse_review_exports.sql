WITH tasks AS (
    SELECT review_id, task_id, try_cast(task_json AS JSON) AS task,
        CASE WHEN json_exists(task, '$.annotations')
            THEN json_extract(task, '$.annotations[#-1].result[*]')
            ELSE json_extract(task, '$.completions[#-1].result[*]') END AS results,
        list_filter(results, lambda entry:
            (entry ->> '$.type') = 'choices' AND json_array_length(entry, '$.value.choices') > 0
        )[1] AS chosen
    FROM (SELECT DISTINCT * FROM review_exports)
)
SELECT review_id, task_id, json_type(task) IS NOT DISTINCT FROM 'OBJECT' AS readable,
    CASE WHEN json_type(task, '$.data.text') = 'VARCHAR' THEN task ->> '$.data.text' END
        AS review_text,
    CASE WHEN json_type(chosen, '$.value.choices[0]') = 'VARCHAR'
        THEN chosen ->> '$.value.choices[0]' END AS choice
FROM tasks
