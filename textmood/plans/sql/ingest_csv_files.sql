-- Each dataset's distinct records from its uploads.
SELECT DISTINCT dataset, fields[1] AS text, list_resize(fields, len(names))[2:] AS extra
FROM $upload_records WHERE fields[1] IS NOT NULL AND fields[1] IS DISTINCT FROM names[1]
