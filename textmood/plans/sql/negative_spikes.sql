-- Each day's Negative count against the rate of the seven days before.
WITH days AS (
    SELECT dataset, day, positive + neutral + negative AS records, negative FROM $daily_sentiment_trend
), based AS (
    SELECT days.*, sum(base.records)::BIGINT AS base_records, sum(base.negative)::BIGINT AS base_negative
    FROM days JOIN days AS base ON base.dataset = days.dataset AND base.day BETWEEN days.day - 7 AND days.day - 1
    GROUP BY ALL
), tested AS (
    SELECT *, (base_negative + 1) / (base_records + 2) AS p, (negative - records * p) / sqrt(records * p * (1 - p)) AS z
    FROM based
)
SELECT * EXCLUDE (p, z), if(abs(z) < 5e-7, 0, z) AS z, round(z, 6) >= 3 AS is_spike FROM tested
