-- Ten bands of probability against the observed share of class 1.
SELECT least(10, round(probability * 1e6)::BIGINT // 100000 + 1)::INT AS bin, count(*) AS n,
    sum(target)::BIGINT AS positives, avg(probability) AS mean_probability, avg(target) AS positive_share
FROM $predict_test_records GROUP BY ALL
