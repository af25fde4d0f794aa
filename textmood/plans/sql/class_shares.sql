-- Count, percentage and rank of each class, for each dataset of classified.
WITH counts AS (
    SELECT dataset, classes.sentiment, count(*) FILTER (classified.sentiment = classes.sentiment) AS n,
        count(*) AS total
    FROM classified CROSS JOIN $sentiments AS classes GROUP BY ALL
)
SELECT dataset, sentiment, n, round_even(1000 * n / total, 0) / 10 AS pct,
    row_number() OVER (PARTITION BY dataset ORDER BY n DESC, sentiment)::INT AS place
FROM counts
