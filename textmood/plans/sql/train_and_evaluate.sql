-- The one-row summary of training and evaluation.
WITH sides AS (
    SELECT count(*) > 0 AS trained, count(*) FILTER (NOT is_test) AS train_rows, count(*) FILTER (is_test) AS test_rows
    FROM $labelled_records
), cells AS (
    SELECT count(*) FILTER (target = 0 AND prediction = 0) AS tn, count(*) FILTER (target < prediction) AS fp,
        count(*) FILTER (target > prediction) AS fn, count(*) FILTER (target = 1 AND prediction = 1) AS tp
    FROM $predict_test_records
)
SELECT *, (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc
FROM sides, (SELECT count(*) AS trained_words FROM $fit_vocabulary), cells
