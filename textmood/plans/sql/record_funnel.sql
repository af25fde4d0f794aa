-- What becomes of each dataset's raw rows.
WITH raw AS (
    SELECT dataset, count(post_id) AS raw_rows, count(post_id) FILTER (text IS NULL) AS null_rows,
        count(*) FILTER (text = header) AS header_rows
    FROM posts FULL JOIN datasets USING (dataset) GROUP BY dataset
), counted AS (
    SELECT raw.*, count(post_id) AS records, count(*) FILTER (clean_text = '') AS empty_records,
        count(*) FILTER (sentiment <> 'Neutral') AS trainable_records
    FROM raw LEFT JOIN $scored_records USING (dataset) GROUP BY ALL
)
SELECT dataset, raw_rows, null_rows, header_rows, raw_rows - null_rows - header_rows - records AS repeat_rows,
    records, empty_records, trainable_records, records <= 1000 AS may_translate, trainable_records > 200 AS may_train
FROM counted
