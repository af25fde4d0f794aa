-- Every content word with its lemma and its record's dataset.
SELECT dataset, post_id, word, lemma FROM $lemmatize_words JOIN $distinct_records USING (post_id)
