-- The corpus-wide model's verdicts on the held-out records.
WITH labelled AS (SELECT *, 'corpus' AS model, 1 AS alpha FROM $labelled_records),
training AS (FROM labelled WHERE NOT is_test), to_predict AS (FROM labelled WHERE is_test)
SELECT post_id, target, prediction, probability FROM $model_predictions
