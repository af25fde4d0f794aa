-- The class counts and shares of the whole corpus.
WITH classified AS (SELECT 'all' AS dataset, sentiment FROM $scored_records)
SELECT sentiment, coalesce(n, 0) AS n, pct, row_number() OVER (ORDER BY n DESC, sentiment)::INT AS place
FROM $sentiments LEFT JOIN $class_shares USING (sentiment)
