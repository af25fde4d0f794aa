-- The ten lemmas that each dataset uses most beyond expectation.
WITH counts AS (
    SELECT dataset, lemma, count(*) AS n FROM $dataset_words GROUP BY ALL
), compared AS (
    SELECT *, sum(n) OVER (PARTITION BY dataset) * sum(n) OVER (PARTITION BY lemma) / sum(n) OVER () AS expected
    FROM counts
), scored AS (
    SELECT *, n * ln(n / expected) AS score FROM compared WHERE n > expected
)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY round(score, 6) DESC, lemma)::INT AS place,
    lemma, n, score
FROM scored QUALIFY place <= 10
