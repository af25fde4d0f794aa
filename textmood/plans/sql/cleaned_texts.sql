-- The rows of raw_texts with their clean_text.
SELECT COLUMNS(lambda name: name NOT LIKE 'after%'), after_10 AS clean_text FROM $cleaning_steps
