-- The records whose class changes when contractions negate too.
WITH old AS $scored_records, to_score AS (SELECT post_id, clean_text FROM old),
lexicon AS (FROM sentiment_lexicon), negations AS (
    FROM $default_negations
    UNION SELECT unnest(['isnt', 'wasnt', 'arent', 'werent', 'dont', 'doesnt', 'didnt', 'cant', 'wont'])
)
SELECT post_id, old.polarity AS old_polarity, old.sentiment AS old_sentiment,
    new.polarity AS new_polarity, new.sentiment AS new_sentiment
FROM old JOIN $text_scores AS new USING (post_id) WHERE old.sentiment <> new.sentiment
