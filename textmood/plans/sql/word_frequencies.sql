-- Every lemma with its occurrences, records and rank.
SELECT lemma, count(*) AS n, count(DISTINCT post_id) AS records, row_number() OVER (ORDER BY n DESC, lemma) AS place
FROM $lemmatize_words GROUP BY lemma
