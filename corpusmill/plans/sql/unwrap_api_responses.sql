WITH responses AS (
    SELECT DISTINCT response_id, try_cast(body AS JSON) AS document, 'api:' || locator AS source,
        coalesce(text_field, 'text') AS text_field, label_field
    FROM http_responses JOIN source_specs USING (source_id)
    WHERE lower(source_type) = 'api' AND status_code < 400
), lists AS (
    SELECT *, json_extract(CASE WHEN json_type(document) = 'OBJECT' THEN list_filter(
        json_extract(document, ['items', 'results', 'data']),
        lambda member: member::VARCHAR NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}')
    )[1] ELSE document END, '$[*]') AS entries
    FROM responses
)
SELECT response_id, position::INT AS position,
    regexp_replace(entry ->> ('/' || text_field), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        AS text,
    entry ->> ('/' || label_field) AS label, source
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM lists WHERE list_bool_and([json_type(e) IS NOT DISTINCT FROM 'OBJECT' FOR e IN entries])
)
WHERE text <> ''
