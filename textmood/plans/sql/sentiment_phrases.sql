-- Every scored phrase of every record.
WITH to_score AS $cleaned_records, lexicon AS (FROM sentiment_lexicon), negations AS $default_negations
SELECT post_id, pos, words, negated, polarity, subjectivity
FROM to_score JOIN $text_phrases ON text_id = md5(clean_text)
