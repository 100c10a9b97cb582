WITH documents AS (SELECT text_id AS doc_id, text FROM labeled_texts)
SELECT doc_id AS text_id, term, n FROM {{term_counts}}
