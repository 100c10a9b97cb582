SELECT first_row_id, n_texts, count(DISTINCT attempt)::INT AS n_tries,
    n_tries = 3 AS failed_all_tries
FROM annotator_replies JOIN {{parse_annotator_replies}} USING (reply_id)
WHERE attempt <= 3
GROUP BY first_row_id, n_texts
HAVING NOT bool_or(usable)
