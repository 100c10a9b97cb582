SELECT row_id, length(regexp_replace(letters, '\P{Latin}+', '', 'g'))::INT AS n_latin,
    length(regexp_replace(letters, '\P{Cyrillic}+', '', 'g'))::INT AS n_cyrillic,
    coalesce(least(n_latin, n_cyrillic) / nullif(n_latin + n_cyrillic, 0), 0) AS minority_share,
    minority_share > 0 AND 10 * least(n_latin, n_cyrillic) >= n_latin + n_cyrillic AS is_mixed
FROM (SELECT row_id, regexp_replace(text, '\PL+', '', 'g') AS letters FROM raw_texts)
WHERE letters IS NOT NULL
