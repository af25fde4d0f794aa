-- All records, and those that are not Neutral.
SELECT count(*) AS total_rows, count(*) FILTER (sentiment <> 'Neutral') AS trainable_rows FROM $scored_records
