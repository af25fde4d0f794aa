-- The rows of to_predict(model, post_id, clean_text) with the verdicts of their models.
WITH parameters AS $model_likelihoods, bases AS (
    SELECT model, target, ln(prior) + coalesce(sum(ln(1 - likelihood)), 0) AS score
    FROM parameters GROUP BY model, target, prior
), parts AS (
    SELECT model, post_id, bases.target, score FROM to_predict JOIN bases USING (model)
    UNION ALL SELECT model, post_id, target, ln(likelihood / (1 - likelihood))
    FROM (SELECT DISTINCT model, post_id, unnest($TERMS) AS term FROM to_predict) JOIN parameters USING (model, term)
), leads AS (
    SELECT model, post_id, max(target) AS only_class,
        sum(score) FILTER (target = 1) - sum(score) FILTER (target = 0) AS d
    FROM parts GROUP BY model, post_id
)
SELECT to_predict.*, coalesce((d > 1e-9)::INT, only_class) AS prediction,
    CASE WHEN d IS NULL THEN only_class WHEN d < ln(1e-12) THEN 0 ELSE 1 / (1 + exp(-d)) END AS probability
FROM to_predict JOIN leads USING (model, post_id)
