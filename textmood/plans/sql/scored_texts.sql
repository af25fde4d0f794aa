-- The rows of raw_texts, cleaned and scored.
WITH to_score AS $cleaned_texts
FROM $default_scores
