-- Every record translated from the language of its sender's app.
WITH to_translate AS (SELECT post_id, app_lang AS lang, clean_text FROM $cleaned_records)
FROM $text_translations
