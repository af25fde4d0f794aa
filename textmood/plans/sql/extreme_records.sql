-- Each dataset's five strongest records of either sign.
SELECT dataset, sentiment, (row_number() OVER strongest)::INT AS place, post_id, text, polarity, subjectivity
FROM $scored_records WHERE sentiment <> 'Neutral'
WINDOW strongest AS (
    PARTITION BY dataset, sentiment ORDER BY round(abs(polarity), 6) DESC, round(subjectivity, 6) DESC, post_id
)
QUALIFY place <= 5
