-- The pairs of adjacent content words with a log-likelihood ratio above 30.
WITH words AS (
    SELECT *, count(*) OVER (PARTITION BY sentiment, word) AS uses, count(*) OVER (PARTITION BY sentiment) AS t
    FROM $class_words
), pairs AS (
    SELECT one.sentiment, one.word || ' ' || two.word AS bigram, one.uses AS a, two.uses AS b, one.t, count(*) AS n
    FROM words AS one JOIN words AS two ON two.post_id = one.post_id AND two.pos = one.pos + 1 GROUP BY ALL
), cells AS (
    SELECT sentiment, bigram, n, unnest([n, a - n, b - n, t - a - b + n]) AS observed,
        unnest([a * b, a * (t - b), (t - a) * b, (t - a) * (t - b)]) / t AS expected
    FROM pairs WHERE t - a - b + n >= 0
)
SELECT sentiment, bigram, n, 2 * sum(observed * ln(observed / expected)) AS llr
FROM cells WHERE observed > 0 GROUP BY sentiment, bigram, n HAVING llr > 30
