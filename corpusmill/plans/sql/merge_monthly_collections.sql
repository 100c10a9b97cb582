SELECT row_id, stripped AS text, label, source, delivery,
    count(*) OVER (PARTITION BY stripped) AS times_seen
FROM (
    SELECT *, regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped,
        coalesce(strftime(collected_on, '%Y-%m'), 'unknown') AS delivery
    FROM raw_texts JOIN {{utc_days}} USING (row_id)
)
WHERE stripped <> ''
QUALIFY row_number() OVER (PARTITION BY stripped ORDER BY delivery, row_id) = 1
