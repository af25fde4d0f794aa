-- Every content word with its lemma.
WITH occurrences AS (
    SELECT post_id, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word
    FROM (SELECT post_id, regexp_extract_all(formatted_text, '[^ ]+') AS words FROM $format_records)
)
FROM $lemmatized_occurrences
