-- The smoothed log chance of every known trigram in every language of samples(lang, text).
WITH raw_texts AS (SELECT lang AS owner, text FROM samples WHERE lang IS NOT NULL), counts AS $text_trigrams
SELECT owner AS lang, trigram, n,
    ln((coalesce(n, 0) + 1) / sum(coalesce(n, 0) + 1) OVER (PARTITION BY owner)) AS log_prob
FROM (SELECT DISTINCT owner FROM counts) CROSS JOIN (SELECT DISTINCT trigram FROM counts)
LEFT JOIN counts USING (owner, trigram)
