-- Each dataset's analysis under the settings for small collections.
WITH settings AS (
    SELECT list_filter($STOP_WORDS, lambda word: word NOT IN ('no', 'not', 'but')) || ['new', 'thanks'] AS stop_words,
        50 AS training_gate, 7 AS seed, 0.2 AS test_fraction, 1000 AS max_terms
), to_score AS (FROM $distinct_records JOIN $clean_records_tidy USING (post_id))
FROM $dataset_overviews
