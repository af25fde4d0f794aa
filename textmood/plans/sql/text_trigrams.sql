-- The trigram counts of the texts of each owner in raw_texts(owner, text).
WITH tokens AS (
    SELECT owner, ' ' || unnest(regexp_extract_all(lower(clean_text), '[^$SPACE]+')) || ' ' AS padded
    FROM $cleaned_texts
)
SELECT owner, substring(padded, start, 3) AS trigram, count(*) AS n
FROM (SELECT *, unnest(range(1, length(padded) - 1)) AS start FROM tokens) GROUP BY ALL
