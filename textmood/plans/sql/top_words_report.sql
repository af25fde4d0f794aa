-- Each dataset's ten most frequent lemmas.
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, lemma)::INT AS place,
    lemma, count(*) AS n
FROM $dataset_words GROUP BY dataset, lemma QUALIFY place <= 10
