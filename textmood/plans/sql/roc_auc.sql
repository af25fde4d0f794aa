-- The chance that a class 1 row outscores a class 0 row, with ties counting half.
WITH scores AS (
    SELECT target, unnest(['prediction', 'probability']) AS curve, unnest([prediction, round(probability, 6)]) AS score
    FROM $predict_test_records
)
SELECT curve, avg((1 + sign(one.score - zero.score)) / 2) AS auc
FROM scores AS one JOIN scores AS zero USING (curve) WHERE one.target = 1 AND zero.target = 0 GROUP BY curve
