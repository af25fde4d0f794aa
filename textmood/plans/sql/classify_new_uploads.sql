-- The corpus-wide model's verdict on every distinct uploaded text.
WITH training AS $corpus_training,
raw_texts AS (SELECT DISTINCT dataset, text, md5(dataset) || md5(text) AS post_id FROM $ingest_csv_files),
to_predict AS (SELECT *, 'corpus' AS model FROM $cleaned_texts), held AS (
    SELECT post_id, count(n) AS known, count(*) - known AS unknown
    FROM (SELECT DISTINCT post_id, unnest($TERMS) AS term FROM to_predict) LEFT JOIN $model_vocabulary USING (term)
    GROUP BY post_id
)
SELECT dataset, text, coalesce(known, 0) AS known_terms, coalesce(unknown, 0) AS unknown_terms, prediction, probability
FROM $model_predictions LEFT JOIN held USING (post_id)
