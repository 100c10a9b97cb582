WITH texts AS (FROM {{measured_texts}}),
counts AS (
    SELECT 'class' AS section,
        CASE label WHEN '0' THEN 'negative' WHEN '1' THEN 'positive'
            ELSE coalesce(label, 'unlabeled') END AS name,
        count(*) AS value
    FROM texts GROUP BY 2
    UNION ALL
    SELECT 'source', coalesce(regexp_replace(source, '^rss:', 'RSS: '), 'unknown'), count(*)
    FROM texts GROUP BY 2
    UNION ALL
    SELECT 'nulls', unnest(['text', 'label', 'source', 'collected_at']),
        count(*) - unnest([count(text), count(label), count(source), count(collected_at)])
    FROM texts
)
SELECT section, name, value::DOUBLE AS value,
    100 * value / (SELECT nullif(count(*), 0) FROM texts) AS pct
FROM counts
UNION ALL
SELECT 'summary',
    unnest(['total_rows', 'sources', 'labeled_rows', 'unlabeled_rows', 'avg_chars', 'avg_words']),
    unnest([
        count(*), count(DISTINCT source), count(label), count(*) - count(label),
        avg(chars), avg(words)
    ]),
    NULL
FROM texts
