-- The translations of the first five records of each small dataset.
SELECT post_id, dataset, clean_text, translated_text FROM $cleaned_records JOIN $translate_records USING (post_id)
QUALIFY count(*) OVER (PARTITION BY dataset) <= 1000 AND row_number() OVER (PARTITION BY dataset ORDER BY post_id) <= 5
