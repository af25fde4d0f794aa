-- Records by their class under classic and under tidy cleaning.
WITH to_score AS $clean_records_tidy, tidy AS $default_scores, pairs AS (
    SELECT classic.sentiment AS classic_sentiment, tidy.sentiment AS tidy_sentiment,
        classic.clean_text <> tidy.clean_text AS changed
    FROM $scored_records AS classic JOIN tidy USING (post_id)
)
SELECT classic_sentiment, tidy_sentiment, count(changed) AS n, count(*) FILTER (changed) AS texts_changed
FROM $sentiments AS a(classic_sentiment) CROSS JOIN $sentiments AS b(tidy_sentiment)
LEFT JOIN pairs USING (classic_sentiment, tidy_sentiment) GROUP BY ALL
