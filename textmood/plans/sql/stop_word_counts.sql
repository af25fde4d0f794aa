-- The occurrences of each default stop word.
WITH tokens AS (SELECT post_id, unnest(tokens) AS term FROM $format_records)
SELECT term, count(post_id) AS n FROM unnest($STOP_WORDS) AS listed(term) LEFT JOIN tokens USING (term) GROUP BY term
