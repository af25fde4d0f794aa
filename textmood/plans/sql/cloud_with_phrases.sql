-- Each class's 200 leading words and set phrases.
WITH words AS $class_words, phrases AS $class_collocations, entries AS (
    SELECT sentiment, term, false AS is_phrase, 1 AS n FROM words
    UNION ALL SELECT sentiment, bigram, true, n FROM phrases
    UNION ALL SELECT sentiment, term, false, -n
    FROM (SELECT sentiment, n, unnest(string_split(bigram, ' ')) AS word FROM phrases)
    JOIN (SELECT DISTINCT sentiment, word, term FROM words) USING (sentiment, word)
), counts AS (
    SELECT sentiment, term, is_phrase, sum(n)::BIGINT AS n FROM entries GROUP BY ALL
)
SELECT *, n / max(n) OVER (PARTITION BY sentiment) AS weight FROM counts WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, term) <= 200
