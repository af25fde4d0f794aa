-- The labelled and split records.
SELECT post_id, clean_text, target, is_test FROM $labelled_records
