-- The word-for-word translation of each row of to_translate(post_id, lang, clean_text).
WITH senses AS (
    SELECT lang, term, arg_min(english, entry_id) AS english FROM glossary WHERE english IS NOT NULL GROUP BY ALL
), words AS (
    SELECT post_id, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS token, lower(token) AS term
    FROM (SELECT post_id, regexp_extract_all(clean_text, '[^$SPACE]+') AS tokens FROM to_translate)
)
SELECT post_id, coalesce(string_agg(coalesce(english, token), ' ' ORDER BY pos), '') AS translated_text,
    count(token) AS tokens, count(english) AS replaced
FROM to_translate LEFT JOIN words USING (post_id) LEFT JOIN senses USING (lang, term) GROUP BY post_id
