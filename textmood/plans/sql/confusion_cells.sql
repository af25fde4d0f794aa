-- The four cells of the confusion matrix.
WITH cells(actual, predicted, cell) AS (
    VALUES (0, 0, 'True Neg'), (0, 1, 'False Pos'), (1, 0, 'False Neg'), (1, 1, 'True Pos')
)
SELECT cells.*, count(*) FILTER (target = actual AND prediction = predicted) AS n,
    round_even(10000 * n / nullif(count(post_id), 0), 0) / 100 AS pct
FROM cells LEFT JOIN $predict_test_records ON true GROUP BY actual, predicted, cell
