-- The lexicon after each word's last valid edit.
WITH history AS (
    SELECT edits.* REPLACE (checked.word AS word)
    FROM lexicon_edits AS edits JOIN $validate_lexicon_edits AS checked USING (edit_id) WHERE verdict = 'ok'
    UNION ALL BY NAME SELECT *, 'put' AS edit_kind FROM sentiment_lexicon
)
SELECT word, polarity, subjectivity, intensity, is_modifier, edit_id FROM history
QUALIFY row_number() OVER (PARTITION BY word ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1 AND edit_kind = 'put'
