-- Each dataset's ten most frequent lemmas without its own stop words.
WITH own AS (SELECT dataset, lower(trim(word, ' ')) AS word FROM custom_stop_words)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, lemma)::INT AS place,
    lemma, count(*) AS n
FROM $dataset_words ANTI JOIN own USING (dataset, word) GROUP BY dataset, lemma QUALIFY place <= 10
