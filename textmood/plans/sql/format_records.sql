-- Every record's tokens, and its text without stop words.
SELECT post_id, regexp_extract_all(lower(replace(clean_text, '_', '')), '[^$SPACE]+') AS tokens,
    coalesce(array_to_string(list_filter(tokens, lambda token: token NOT IN $STOP_WORDS), ' '), '') AS formatted_text
FROM $cleaned_records
