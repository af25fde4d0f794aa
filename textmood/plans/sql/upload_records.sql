-- The fields of every record of every well-quoted upload, with those of its header.
WITH files AS (
    SELECT *, regexp_extract_all(body, '("[^"]*"|[^"\n])+') AS lines FROM $normalized_uploads WHERE well_quoted
), records AS (
    SELECT file_id, dataset, generate_subscripts(lines, 1) AS line, list_transform(
        regexp_extract_all(unnest(lines) || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')) AS fields
    FROM files
)
SELECT *, first_value(fields) OVER (PARTITION BY file_id ORDER BY line) AS names FROM records
