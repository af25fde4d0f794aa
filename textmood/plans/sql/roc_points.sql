-- Both ROC curves with the area up to each point.
WITH scores AS (
    SELECT target, unnest(['prediction', 'probability']) AS curve, unnest([prediction, round(probability, 6)]) AS score
    FROM $predict_test_records
), rates AS (
    SELECT curve, threshold, avg((score >= threshold)::INT) FILTER (target = 0) AS fpr,
        avg((score >= threshold)::INT) FILTER (target = 1) AS tpr
    FROM (SELECT DISTINCT curve, score AS threshold FROM scores) JOIN scores USING (curve)
    GROUP BY curve, threshold HAVING count(DISTINCT target) = 2
), segments AS (
    SELECT *, (row_number() OVER along - 1)::INT AS point,
        coalesce((fpr - lag(fpr) OVER along) * (tpr + lag(tpr) OVER along) / 2, 0) AS strip
    FROM (FROM rates UNION SELECT curve, NULL, 0, 0 FROM rates)
    WINDOW along AS (PARTITION BY curve ORDER BY threshold DESC NULLS FIRST)
)
SELECT curve, point, threshold, fpr, tpr, sum(strip) OVER (PARTITION BY curve ORDER BY point) AS area FROM segments
