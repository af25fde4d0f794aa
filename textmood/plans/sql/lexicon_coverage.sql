-- How much of each dataset's text the lexicon knows.
WITH records AS $scored_records, tokens AS (
    SELECT post_id, unnest(regexp_extract_all(lower(clean_text), '[^$SPACE]+')) AS token FROM records
)
SELECT dataset, count(DISTINCT post_id) AS records, count(token) AS tokens, count(word) AS hits,
    count(DISTINCT word) AS lexicon_words,
    count(DISTINCT post_id) - count(DISTINCT post_id) FILTER (word IS NOT NULL) AS no_hit_records,
    count(DISTINCT post_id) FILTER (word IS NOT NULL AND sentiment = 'Neutral') AS balanced_records
FROM records LEFT JOIN tokens USING (post_id) LEFT JOIN sentiment_lexicon ON word = token GROUP BY dataset
