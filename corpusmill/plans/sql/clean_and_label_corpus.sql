SELECT row_id, kept.text, label, source, auto_label, confidence, is_disputed
FROM {{clean_aggressive}} AS kept JOIN {{label_unlabeled_only}} USING (row_id)
