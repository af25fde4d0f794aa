-- The summary row of the whole corpus.
SELECT count(*) AS total_rows,
    round_even(1000 * count(*) FILTER (polarity > 0) / nullif(total_rows, 0), 0) / 10 AS positive_pct,
    round_even(1000 * count(*) FILTER (polarity < 0) / nullif(total_rows, 0), 0) / 10 AS negative_pct,
    (SELECT count(*) FROM $fit_vocabulary) AS trained_words
FROM $scored_records
