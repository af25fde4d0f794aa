-- The rows of raw_texts with their text after each of the ten classic cleaning steps.
SELECT *,
    regexp_replace(text, '@[A-Za-z0-9_]+', '', 'g') AS after_1,
    regexp_replace(after_1, '[0-9]', '', 'g') AS after_2,
    regexp_replace(after_2, '["'']', '', 'g') AS after_3,
    -- Twice, because one pass uses up the letter that the next match starts with.
    regexp_replace(
        regexp_replace(after_3, '([A-Za-z])([/_])([A-Za-z])', '\1 \2 \3', 'g'),
        '([A-Za-z])([/_])([A-Za-z])', '\1 \2 \3', 'g') AS after_4,
    replace(after_4, '#', '') AS after_5,
    regexp_replace(after_5, 'RT[$SPACE]+', '', 'g') AS after_6,
    regexp_replace(after_6, 'https?://[^$SPACE]+', '', 'g') AS after_7,
    replace(after_7, chr(10), ' ') AS after_8,
    regexp_replace(after_8, '[^$WORD$SPACE]', '', 'g') AS after_9,
    regexp_replace(
        replace(regexp_replace(after_9, '[$SPACE]{2,}', ' ', 'g'), chr(9), ''),
        '\A[$SPACE]+|[$SPACE]+\z', '', 'g') AS after_10
FROM raw_texts
