-- The rows of to_score with their scores and class, under lexicon and negations.
WITH means AS (
    SELECT text_id, avg(polarity) AS polarity, avg(subjectivity) AS subjectivity
    FROM $text_phrases GROUP BY text_id
)
SELECT to_score.*,
    if(abs(means.polarity) >= 5e-7, means.polarity, 0) AS polarity,
    coalesce(means.subjectivity, 0) AS subjectivity,
    CASE WHEN means.polarity >= 5e-7 THEN 'Positive' WHEN means.polarity <= -5e-7 THEN 'Negative'
        ELSE 'Neutral' END AS sentiment
FROM to_score LEFT JOIN means ON text_id = md5(clean_text)
