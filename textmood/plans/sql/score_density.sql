-- Record counts on a 20 by 20 grid of polarity and subjectivity.
SELECT least(20, (round(polarity * 1e6)::BIGINT + 1000000) // 100000 + 1)::INT AS polarity_bin,
    least(20, round(subjectivity * 1e6)::BIGINT // 50000 + 1)::INT AS subjectivity_bin, count(*) AS n
FROM $scored_records GROUP BY ALL
