-- The cleaned texts of the Positive and Negative records.
SELECT post_id, sentiment, clean_text FROM $scored_records WHERE sentiment <> 'Neutral'
