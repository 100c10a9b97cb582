SELECT row_id, usable AS answered, CASE WHEN is_new THEN 'pos' ELSE answers.label END AS auto_label,
    confidence, confidence < 0.7 AS is_disputed
FROM {{parse_annotator_replies}} AS answers
JOIN (SELECT DISTINCT reply_id, attempt FROM annotator_replies) USING (reply_id)
JOIN raw_texts USING (row_id)
WHERE attempt <= 3
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY usable DESC, attempt, reply_id) = 1
