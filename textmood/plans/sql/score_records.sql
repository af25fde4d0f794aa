-- Every record's cleaned text, scores and class.
SELECT post_id, dataset, clean_text, polarity, subjectivity, sentiment FROM $scored_records
