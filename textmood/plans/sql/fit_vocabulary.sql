-- The vocabulary with inverse document frequencies.
WITH training AS $corpus_training
SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_index, n, doc_freq,
    ln((1 + (SELECT count(*) FROM training)) / (1 + doc_freq)) + 1 AS idf
FROM $model_vocabulary
