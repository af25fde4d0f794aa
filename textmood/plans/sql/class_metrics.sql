-- Precision, recall and F1 of both classes.
SELECT label, count(*) FILTER (target = label) AS support, count(*) FILTER (prediction = label) AS predicted,
    count(*) FILTER (target = label AND prediction = label) AS correct,
    correct / nullif(predicted, 0) AS "precision", correct / nullif(support, 0) AS recall,
    2 * correct / nullif(predicted + support, 0) AS f1
FROM (VALUES (0), (1)) AS classes(label) LEFT JOIN $predict_test_records ON true GROUP BY label
