-- The sentiment around every lemma of a word outside the lexicon.
WITH subjects AS (SELECT DISTINCT post_id, lemma FROM $lemmatize_words ANTI JOIN sentiment_lexicon USING (word))
SELECT dataset, lemma, $CLASS_COUNTS, $MEAN_POLARITY
FROM subjects JOIN $scored_records USING (post_id) GROUP BY dataset, lemma
