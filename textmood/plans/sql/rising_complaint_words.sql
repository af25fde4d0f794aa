-- The twenty lemmas that grew most among each week's Negative records.
WITH complaints AS (
    SELECT post_id, date_trunc('week', posted_at AT TIME ZONE 'UTC')::DATE AS week
    FROM $scored_records WHERE sentiment = 'Negative' AND posted_at IS NOT NULL
), counts AS (
    SELECT week, lemma, count(DISTINCT post_id) AS records
    FROM complaints JOIN $lemmatize_words USING (post_id) GROUP BY ALL
), compared AS (
    SELECT counts.*, coalesce(earlier.records, 0) AS previous, (counts.records + 1) / (previous + 1) AS growth
    FROM counts LEFT JOIN counts AS earlier ON earlier.lemma = counts.lemma AND earlier.week = counts.week - 7
    WHERE counts.week - 7 IN (SELECT week FROM complaints)
)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY growth DESC, records DESC, lemma)::INT AS place,
    lemma, records, previous, growth
FROM compared WHERE records > previous QUALIFY place <= 20
