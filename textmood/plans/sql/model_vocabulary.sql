-- The most frequent terms of each model in training(model, post_id, clean_text, target).
-- There are at most 500,000, or fewer if training has a column max_terms.
SELECT model, term, count(*) AS n, count(DISTINCT post_id) AS doc_freq,
    count(DISTINCT post_id) FILTER (target = 1) AS positives
FROM (SELECT model, post_id, target, least(*COLUMNS('max_terms')) AS cap, unnest($TERMS) AS term
    FROM (SELECT *, 500000 AS default_max_terms FROM training))
GROUP BY model, term, cap QUALIFY row_number() OVER (PARTITION BY model ORDER BY n DESC, term) <= cap
