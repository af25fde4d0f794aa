-- What each classic cleaning step changes.
WITH raw_texts AS $distinct_records, stages AS (
    SELECT [text, after_1, after_2, after_3, after_4, after_5, after_6, after_7, after_8, after_9, after_10] AS texts
    FROM $cleaning_steps
)
SELECT step::INT AS step, count(*) FILTER (texts[step] <> texts[step + 1]) AS records_changed,
    coalesce(sum(length(texts[step + 1]) - length(texts[step])), 0)::BIGINT AS length_change
FROM range(1, 11) AS steps(step) LEFT JOIN stages ON true GROUP BY step
