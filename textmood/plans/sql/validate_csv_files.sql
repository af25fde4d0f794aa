-- Every upload's status and defects.
WITH findings AS (
    SELECT file_id, names[1] AS header, len(names)::INT AS width, count(*) - 1 AS records,
        count(*) FILTER (line > 1 AND fields[1] IS NULL) AS null_texts,
        count(*) FILTER (line > 1 AND fields[1] = names[1]) AS header_repeats,
        count(*) FILTER (len(fields) <> len(names)) AS ragged
    FROM $upload_records GROUP BY ALL
)
SELECT file_id, dataset, CASE WHEN NOT well_quoted THEN 'malformed' WHEN width > 0 THEN 'ok' ELSE 'empty' END AS status,
    header, width, records, null_texts, header_repeats, ragged
FROM $normalized_uploads LEFT JOIN findings USING (file_id)
