WITH replies AS (
    SELECT reply_id, first_row_id, n_texts, coalesce(
        try_cast(regexp_replace(reply, '^\s*```[a-z]*|```\s*$', '', 'g') AS JSON),
        try_cast(regexp_extract(reply, '(?s)\[.*\]') AS JSON)
    ) AS document
    FROM (SELECT DISTINCT * FROM annotator_replies)
), answers AS (
    SELECT reply_id, position, first_row_id + position - 1 AS row_id,
        json_type(document) IS NOT DISTINCT FROM 'ARRAY' AS is_list,
        json_extract(document, position - 1) AS answer,
        position <= json_array_length(document) AS is_given,
        json_type(answer, '$.confidence') IS NULL AS lacks_confidence,
        try_cast(answer ->> 'confidence' AS DOUBLE) AS stated_confidence,
        CASE WHEN json_type(answer, '$.label') = 'VARCHAR' THEN answer ->> 'label' END AS stated
    FROM (SELECT *, unnest(range(1, n_texts + 1))::INT AS position FROM replies)
), judged AS (
    SELECT *, lower(stated) IN ('pos', 'neg', 'neutral', 'mixed') AS is_known,
        bool_and(is_list AND (NOT is_given OR json_type(answer) IS NOT DISTINCT FROM 'OBJECT'
            AND (lacks_confidence OR stated_confidence IS NOT NULL)
        )) OVER (PARTITION BY reply_id) AS usable
    FROM answers
)
SELECT reply_id, position, row_id, usable,
    CASE WHEN NOT usable OR stated IS NULL THEN 'pos' WHEN is_known THEN lower(stated)
        ELSE stated END AS label,
    CASE WHEN usable AND is_given THEN greatest(0, least(1, coalesce(stated_confidence, 0.5)))
        ELSE 0 END AS confidence,
    coalesce(usable AND NOT is_known, false) AS is_new
FROM judged
