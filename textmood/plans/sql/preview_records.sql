-- The first five records as read, cleaned and scored.
SELECT post_id, dataset, text, clean_text, polarity, subjectivity, sentiment
FROM $scored_records ORDER BY post_id LIMIT 5
