-- Class shares by distinct text and by posting volume, at three levels.
WITH grouped AS (
    SELECT unnest(['dataset', 'channel', 'all']) AS level,
        unnest([dataset, coalesce(channel, 'unknown'), 'all']) AS name,
        sentiment AS own, copies
    FROM $scored_records LEFT JOIN datasets USING (dataset)
)
SELECT level, name, sentiment, count(*) FILTER (own = sentiment) AS records,
    sum(if(own = sentiment, copies, 0))::BIGINT AS posts,
    100 * records / count(*) AS record_pct, 100 * posts / sum(copies) AS post_pct
FROM grouped CROSS JOIN $sentiments GROUP BY level, name, sentiment
