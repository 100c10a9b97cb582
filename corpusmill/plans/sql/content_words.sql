-- Every occurrence of a word that is no stop word, with its text's class.
SELECT class_label, word
FROM (
    SELECT class_label, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word
    FROM {{measured_texts}}
)
WHERE length(word) >= 3 AND word NOT IN (
    'the', 'and', 'but', 'for', 'with', 'are', 'was', 'were', 'been', 'has', 'have', 'had', 'this',
    'that', 'they', 'she', 'you', 'not', 'its', 'from', 'his', 'her', 'their', 'him', 'would',
    'did', 'does', 'can', 'could', 'will', 'what', 'which', 'who', 'about', 'just', 'more', 'also',
    'when', 'there', 'one', 'all', 'very', 'out', 'than', 'into', 'even', 'some', 'only', 'other',
    'after', 'how', 'any', 'your', 'them', 'then', 'these', 'those', 'each', 'over', 'such',
    'through'
)
