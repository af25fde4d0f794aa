-- The trigrams seen in each language.
WITH samples AS (FROM language_samples)
FROM $sample_profiles WHERE n > 0
