-- Class counts per detected language before and after translation.
WITH to_translate AS (FROM $scored_records JOIN $detect_language USING (post_id)),
to_score AS (SELECT post_id, translated_text AS clean_text FROM $text_translations)
SELECT lang, classes.sentiment, count(*) FILTER (to_translate.sentiment = classes.sentiment) AS n_before,
    count(*) FILTER (translated.sentiment = classes.sentiment) AS n_after
FROM to_translate JOIN $default_scores AS translated USING (post_id) CROSS JOIN $sentiments AS classes GROUP BY ALL
