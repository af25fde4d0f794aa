-- Lemma counts per class.
SELECT sentiment, lemma, count(*) AS n FROM $lemmatize_words JOIN $scored_records USING (post_id) GROUP BY ALL
