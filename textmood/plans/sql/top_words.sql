-- The ten most frequent lemmas of the corpus.
SELECT place::INT AS place, lemma, n FROM $word_frequencies WHERE place <= 10
