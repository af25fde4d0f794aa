-- The scored phrases of each distinct clean_text of to_score, under lexicon and negations.
WITH texts AS (
    SELECT DISTINCT md5(clean_text) AS text_id, regexp_extract_all(lower(clean_text), '[^$SPACE]+') AS tokens
    FROM to_score
), tokens AS (
    SELECT text_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) - 1 AS pos FROM texts
), in_context AS (
    SELECT *,
        last_value(CASE WHEN word IS NOT NULL OR length(token) > 1 THEN token END IGNORE NULLS)
            OVER earlier AS cue,
        last_value(CASE WHEN word IS NOT NULL THEN is_modifier WHEN length(token) > 2 THEN false END IGNORE NULLS)
            OVER earlier AS modified
    FROM tokens LEFT JOIN lexicon ON word = token
    WINDOW earlier AS (PARTITION BY text_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), hits AS (
    SELECT *, coalesce(cue IN (FROM negations), false) AS is_negated,
        count(*) FILTER (modified IS NOT TRUE) OVER (PARTITION BY text_id ORDER BY pos) AS phrase
    FROM in_context WHERE word IS NOT NULL
), scaled AS (
    SELECT *, lag(if(is_negated, 1 / intensity, intensity), 1, 1)
        OVER (PARTITION BY text_id, phrase ORDER BY pos) AS factor
    FROM hits
)
SELECT text_id, min(pos)::INT AS pos, string_agg(token, ' ' ORDER BY pos) AS words, bool_or(is_negated) AS negated,
    greatest(-1, least(1, arg_max(polarity * factor, pos))) * if(bool_or(is_negated), -0.5, 1) + 0 AS polarity,
    least(1, arg_max(subjectivity * factor, pos)) AS subjectivity
FROM scaled GROUP BY text_id, phrase
