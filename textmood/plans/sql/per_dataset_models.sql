-- Each dataset's own model against the corpus-wide one.
WITH labelled AS (
    SELECT *, dataset AS model, 1 AS alpha, count(*) OVER (PARTITION BY dataset) AS size FROM $labelled_records
), training AS (
    SELECT * EXCLUDE (size) FROM labelled WHERE size > 200 AND NOT is_test
), to_predict AS (
    FROM labelled WHERE is_test
), own AS (
    SELECT dataset, count(*) FILTER (prediction = target) AS correct FROM $model_predictions GROUP BY dataset
), words AS (
    SELECT model AS dataset, count(*) AS n FROM $model_vocabulary GROUP BY model
), sides AS (
    SELECT dataset, count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows,
        count(*) FILTER (prediction = target) AS shared_correct
    FROM labelled LEFT JOIN $predict_test_records USING (post_id, target) GROUP BY dataset
)
SELECT dataset, train_rows, test_rows, coalesce(words.n, 0) AS trained_words,
    if(train_rows > 0 AND train_rows + test_rows > 200, coalesce(own.correct, 0), NULL) AS own_correct, shared_correct
FROM sides LEFT JOIN words USING (dataset) LEFT JOIN own USING (dataset)
