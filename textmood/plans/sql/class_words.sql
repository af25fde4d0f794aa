-- Every content word of the Positive and Negative records, with the term it counts under.
WITH tokenized AS (
    SELECT post_id, sentiment, regexp_extract_all(lower(clean_text), '[^$SPACE]+') AS tokens
    FROM $scored_records WHERE sentiment <> 'Neutral'
), words AS (
    FROM (SELECT post_id, sentiment, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS word FROM tokenized)
    WHERE word NOT IN $STOP_WORDS
), singulars AS (
    SELECT DISTINCT sentiment, word AS singular, word || 's' AS word FROM words WHERE word NOT LIKE '%s'
)
SELECT words.*, coalesce(singular, word) AS term FROM words LEFT JOIN singulars USING (sentiment, word)
