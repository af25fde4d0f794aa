-- Twenty separately fitted models: each smoothing value with each fold left out.
WITH trials AS (
    SELECT post_id, clean_text, target, alpha::DOUBLE AS alpha, fold::INT AS fold,
        alpha || '/' || fold AS model, draw % 5 = fold AS left_out
    FROM $labelled_records, unnest([0.01, 0.1, 1, 10]) AS alphas(alpha), range(5) AS folds(fold) WHERE NOT is_test
), training AS (FROM trials WHERE NOT left_out), to_predict AS (FROM trials WHERE left_out), results AS (
    SELECT alpha, fold, count(*) AS n, count(*) FILTER (prediction = target) AS correct
    FROM $model_predictions GROUP BY ALL
)
SELECT *, correct / n AS accuracy,
    alpha = (SELECT alpha FROM results GROUP BY alpha ORDER BY sum(correct) DESC, alpha DESC LIMIT 1) AS is_best
FROM results
