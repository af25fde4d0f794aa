-- Each document without the lines whose key ten documents have.
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), keyed AS (
    SELECT doc_id, place, line,
        translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line FROM split)
), common AS (
    SELECT line_key, true AS dropped FROM keyed WHERE line_key <> '' GROUP BY line_key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key) GROUP BY doc_id
