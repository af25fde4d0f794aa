-- The same verdicts from a fitted and from a loaded model.
SELECT run, post_id, model_source, prediction, probability
FROM $predict_test_records CROSS JOIN (VALUES (1, 'fitted'), (2, 'loaded')) AS runs(run, model_source)
