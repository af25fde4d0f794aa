-- The corpus-wide model's verdicts on the Neutral records.
WITH training AS $corpus_training,
to_predict AS (SELECT *, 'corpus' AS model FROM $scored_records WHERE sentiment = 'Neutral')
SELECT post_id, dataset, prediction, probability FROM $model_predictions
