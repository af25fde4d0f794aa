-- Held-out documents by actual and detected language.
WITH labelled AS (
    SELECT doc_id AS owner, text, lang, $DRAW / 4294967296 < 0.05 AS held_out FROM documents WHERE lang IS NOT NULL
), samples AS (FROM labelled WHERE NOT held_out), raw_texts AS (FROM labelled WHERE held_out)
SELECT labelled.lang AS actual, found.lang AS detected, count(*) AS n, n / sum(n) OVER (PARTITION BY actual) AS share
FROM labelled JOIN $text_languages AS found USING (owner) GROUP BY actual, detected
