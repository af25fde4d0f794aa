-- The corpus-wide model's verdict on every usable post.
WITH training AS $corpus_training, raw_texts AS $usable_posts,
to_predict AS (SELECT *, 'corpus' AS model FROM $cleaned_texts)
SELECT post_id, dataset, prediction, probability FROM $model_predictions
