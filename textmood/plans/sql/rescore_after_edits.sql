-- The records whose scores differ under the edited lexicon, by scoring all of them again.
WITH old AS $scored_records, to_score AS (SELECT post_id, clean_text FROM old),
lexicon AS $merge_lexicon_edits, negations AS $default_negations
SELECT post_id, old.polarity AS old_polarity, new.polarity AS new_polarity,
    old.subjectivity AS old_subjectivity, new.subjectivity AS new_subjectivity,
    old.sentiment AS old_sentiment, new.sentiment AS new_sentiment
FROM old JOIN $text_scores AS new USING (post_id)
WHERE old.sentiment <> new.sentiment
    OR greatest(abs(old.polarity - new.polarity), abs(old.subjectivity - new.subjectivity)) > 1e-6
