-- Every usable post, scored once.
WITH raw_texts AS $usable_posts
SELECT post_id, dataset, clean_text, polarity, subjectivity, sentiment FROM $scored_texts
