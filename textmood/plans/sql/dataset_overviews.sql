-- The analysis of each dataset in to_score(post_id, dataset, text, clean_text) under the one row of settings.
WITH scored AS (FROM $default_scores, settings), labelled AS (
    SELECT *, dataset AS model, 1 AS alpha, (polarity > 0)::INT AS target,
        ('0x' || left(md5(seed || ':' || text), 8))::BIGINT / 4294967296 < test_fraction AS is_test
    FROM scored WHERE sentiment <> 'Neutral' QUALIFY count(*) OVER (PARTITION BY dataset) > training_gate
), training AS (FROM labelled WHERE NOT is_test), to_predict AS (FROM labelled WHERE is_test), occurrences AS (
    SELECT dataset, word
    FROM (SELECT dataset, unnest(regexp_extract_all(lower(replace(clean_text, '_', '')), '[^$SPACE]+')) AS word FROM scored)
    WHERE word NOT IN (SELECT unnest(stop_words) FROM settings)
), ranked AS (
    SELECT dataset, list(lemma ORDER BY n DESC, lemma)[:10] AS lemmas
    FROM (SELECT dataset, lemma, count(*) AS n FROM $lemmatized_occurrences GROUP BY ALL) GROUP BY dataset
), shares AS (
    SELECT dataset, count(*) AS total_rows,
        round_even(1000 * count(*) FILTER (polarity > 0) / total_rows, 0) / 10 AS positive_pct,
        round_even(1000 * count(*) FILTER (polarity < 0) / total_rows, 0) / 10 AS negative_pct
    FROM scored GROUP BY dataset
)
SELECT shares.*, coalesce(lemmas, []) AS top_lemmas, coalesce(learned, 0) AS train_rows,
    coalesce(tested, 0) AS test_rows, coalesce(terms, 0) AS trained_words, coalesce(hits, 0) AS correct
FROM shares LEFT JOIN ranked USING (dataset)
LEFT JOIN (SELECT dataset, count(*) AS learned FROM training GROUP BY dataset) USING (dataset)
LEFT JOIN (SELECT model AS dataset, count(*) AS terms FROM $model_vocabulary GROUP BY model) USING (dataset)
LEFT JOIN (
    SELECT dataset, count(*) AS tested, count(*) FILTER (prediction = target) AS hits
    FROM $model_predictions GROUP BY dataset
) USING (dataset)
