-- The ten most frequent phrases per dataset and direction.
WITH counts AS (
    SELECT dataset, if(polarity > 0, 'up', 'down') AS direction, words, negated,
        count(*) AS n, count(DISTINCT post_id) AS records
    FROM $sentiment_phrases JOIN $distinct_records USING (post_id) WHERE polarity <> 0 GROUP BY ALL
)
SELECT dataset, direction,
    row_number() OVER (PARTITION BY dataset, direction ORDER BY n DESC, words, negated)::INT AS place,
    words, negated, n, records
FROM counts QUALIFY place <= 10
