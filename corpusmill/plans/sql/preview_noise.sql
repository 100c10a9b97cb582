SELECT row_id, substring(text, 1, 200) AS snippet, count(*) OVER () AS n_matching
FROM raw_texts
WHERE regexp_matches(text, '&amp;|&#39;|<br|&lt;|&gt;')
ORDER BY row_id LIMIT 5
