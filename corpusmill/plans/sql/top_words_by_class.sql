SELECT class_label,
    row_number() OVER (PARTITION BY class_label ORDER BY n DESC, word)::INT AS rank, word, n
FROM (SELECT class_label, word, count(*) AS n FROM {{content_words}} GROUP BY ALL)
WHERE class_label IS NOT NULL
QUALIFY rank <= 10
