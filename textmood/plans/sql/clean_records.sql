-- Every record after the classic cleaning rules.
SELECT post_id, clean_text FROM $cleaned_records
