-- [\pZ\t-\r\x85] is Unicode white space.
WITH pieces AS (
    SELECT row_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT row_id, regexp_extract_all(text, '&(?:[A-Za-z]+|#[0-9]+);|&|[^&]+') AS parts
        FROM raw_texts
    )
), decoded AS (
    SELECT row_id, string_agg(
        CASE
            WHEN piece = '&amp;' THEN '&'
            WHEN piece = '&lt;' THEN '<'
            WHEN piece = '&gt;' THEN '>'
            WHEN piece = '&quot;' THEN '"'
            WHEN piece = '&apos;' THEN ''''
            WHEN piece = '&nbsp;' THEN ' '
            WHEN code < 55296 OR code BETWEEN 57344 AND 1114111 THEN chr(code)
            ELSE piece
        END, '' ORDER BY place) AS plain
    FROM (SELECT *, try_cast(regexp_extract(piece, '^&#([0-9]+);$', 1) AS INT) AS code FROM pieces)
    GROUP BY row_id
), steps AS (
    SELECT row_id, text AS original,
        regexp_replace(coalesce(plain, text), '<[^>]{1,60}>', ' ', 'g') AS untagged,
        regexp_replace(untagged, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]', ' ', 'g') AS printable,
        regexp_replace(printable, '[\pZ\t-\r\x85]{2,}', ' ', 'g') AS spaced,
        regexp_replace(spaced, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS cleaned
    FROM raw_texts LEFT JOIN decoded USING (row_id)
)
SELECT row_id, cleaned AS text, cleaned IS DISTINCT FROM original AS changed FROM steps
