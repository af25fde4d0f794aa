-- The language of every record.
WITH samples AS (FROM language_samples), raw_texts AS (SELECT post_id AS owner, text FROM $distinct_records)
SELECT owner AS post_id, lang, trigrams FROM $text_languages
