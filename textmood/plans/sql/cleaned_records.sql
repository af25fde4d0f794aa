-- The records with all their columns and their clean_text.
WITH raw_texts AS $distinct_records
FROM $cleaned_texts
