-- Every upload without byte-order mark and CRLF, and whether it uses quotes properly.
SELECT file_id, dataset, replace(regexp_replace(content, '\A\x{FEFF}', ''), chr(13) || chr(10), chr(10)) AS body,
    regexp_full_match(body || ',', '(("([^"]|"")*"|[^",\n]*)[,\n])*') AS well_quoted
FROM csv_files
