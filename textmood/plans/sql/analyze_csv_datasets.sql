-- The summary row of each dataset with uploads.
WITH raw_texts AS (SELECT row_number() OVER () AS post_id, dataset, text FROM $ingest_csv_files),
scored AS $scored_texts, training AS (
    SELECT *, dataset AS model, (polarity > 0)::INT AS target FROM scored WHERE sentiment <> 'Neutral'
    QUALIFY count(*) OVER (PARTITION BY dataset) > 200 AND $DRAW / 4294967296 >= 0.05
), words AS (
    SELECT model AS dataset, count(*) AS n FROM $model_vocabulary GROUP BY model
)
SELECT dataset, count(text) AS total_rows,
    round_even(1000 * count(*) FILTER (polarity > 0) / nullif(total_rows, 0), 0) / 10 AS positive_pct,
    round_even(1000 * count(*) FILTER (polarity < 0) / nullif(total_rows, 0), 0) / 10 AS negative_pct,
    coalesce(max(words.n), 0) AS trained_words
FROM (SELECT DISTINCT dataset FROM csv_files) LEFT JOIN scored USING (dataset) LEFT JOIN words USING (dataset)
GROUP BY dataset
