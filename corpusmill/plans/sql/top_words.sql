SELECT row_number() OVER (ORDER BY n DESC, word)::INT AS rank, word, n
FROM (SELECT word, count(*) AS n FROM {{content_words}} GROUP BY word)
QUALIFY rank <= 20
