-- The published class shares, with the run that last wrote each dataset.
WITH refreshed AS (SELECT dataset FROM posts WHERE received_at >= TIMESTAMPTZ '2025-04-27 00:00:00+00')
SELECT dataset, sentiment, n, pct, if(dataset IN (FROM refreshed), 2, 1) AS run FROM $sentiment_report
