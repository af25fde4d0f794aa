-- The parameters of each model in training(model, alpha, post_id, clean_text, target).
WITH classes AS (
    SELECT model, alpha, target, count(*) AS size, size / sum(size) OVER (PARTITION BY model) AS prior
    FROM training GROUP BY model, alpha, target
)
SELECT model, target, term, if(target = 1, positives, doc_freq - positives) AS records,
    (records + alpha) / (size + 2 * alpha) AS likelihood, prior
FROM classes LEFT JOIN $model_vocabulary USING (model)
