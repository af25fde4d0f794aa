-- The rows of to_score scored with the stored lexicon and the default negations.
WITH lexicon AS (FROM sentiment_lexicon), negations AS $default_negations
FROM $text_scores
