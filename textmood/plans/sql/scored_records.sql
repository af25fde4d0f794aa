-- The records with all their columns, their clean_text and their scores.
WITH raw_texts AS $distinct_records
FROM $scored_texts
