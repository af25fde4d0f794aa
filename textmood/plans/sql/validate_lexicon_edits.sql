-- Every edit's verdict.
SELECT DISTINCT edit_id, word, CASE
    WHEN regexp_full_match(word, '[$WORD]+') IS NOT TRUE THEN 'bad_word'
    WHEN edit_kind = 'remove' THEN 'ok'
    WHEN edit_kind IS DISTINCT FROM 'put' THEN 'bad_kind'
    WHEN polarity IS NULL OR subjectivity IS NULL OR intensity IS NULL OR is_modifier IS NULL THEN 'missing_value'
    WHEN abs(polarity) <= 1 AND subjectivity BETWEEN 0 AND 1 AND intensity > 0 AND isfinite(intensity) THEN 'ok'
    ELSE 'out_of_range' END AS verdict
FROM (SELECT * REPLACE (lower(trim(word, ' ')) AS word) FROM lexicon_edits)
