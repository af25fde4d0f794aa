-- The language of each owner in raw_texts(owner, text), under the profiles of samples.
WITH scores AS (
    SELECT owner, lang, sum(found.n)::BIGINT AS trigrams, sum(found.n * log_prob) AS score
    FROM $text_trigrams AS found JOIN $sample_profiles USING (trigram) GROUP BY owner, lang
    QUALIFY score >= max(score) OVER (PARTITION BY owner) - 1e-9
)
SELECT owner, coalesce(min(scores.lang), 'und') AS lang, coalesce(max(trigrams), 0) AS trigrams
FROM raw_texts LEFT JOIN scores USING (owner) GROUP BY owner
