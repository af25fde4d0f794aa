-- Each dataset's analysis under the default settings.
WITH settings AS (
    SELECT $STOP_WORDS AS stop_words, 200 AS training_gate, 26105111 AS seed, 0.05 AS test_fraction
), to_score AS $cleaned_records
FROM $dataset_overviews
