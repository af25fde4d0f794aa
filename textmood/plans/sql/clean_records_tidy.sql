-- Every record after the tidy cleaning rules.
WITH split AS (
    SELECT post_id,
        regexp_replace(text, 'https?://[^$SPACE]+', '', 'g') AS unlinked,
        regexp_replace(unlinked, '@[A-Za-z0-9_]+|[0-9"'']', '', 'g') AS stripped,
        regexp_replace(stripped, '([A-Za-z])([/_])([A-Za-z])', '\1 \2 \3', 'g') AS half_spaced,
        string_split(regexp_replace(half_spaced, '([A-Za-z])([/_])([A-Za-z])', '\1 \2 \3', 'g'), '') AS chars
    FROM $distinct_records
), squeezed AS (
    SELECT post_id,
        list_filter(chars, lambda c, i: i < 3 OR c <> chars[i - 1] OR c <> chars[i - 2]) AS kept,
        replace(array_to_string(kept, ''), '#', '') AS untagged,
        -- No hash mark is left, so one can shield each RT that follows a word character.
        regexp_replace(regexp_replace(untagged, '([$WORD])RT', '\1R#T', 'g'), '([$WORD])RT', '\1R#T', 'g') AS shielded,
        replace(regexp_replace(shielded, 'RT[$SPACE]+', '', 'g'), '#', '') AS unmarked
    FROM split
)
SELECT post_id, trim(regexp_replace(unmarked, '[^$WORD]+', ' ', 'g')) AS clean_text FROM squeezed
