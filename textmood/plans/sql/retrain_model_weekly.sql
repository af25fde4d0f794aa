-- How each week's records are predicted by the model of all earlier weeks, and by the first such model.
WITH dated AS (
    SELECT post_id, clean_text, (polarity > 0)::INT AS target, week FROM $scored_records JOIN (
        SELECT dataset, text, date_trunc('week', make_timestamp(epoch_us(min(received_at))))::DATE AS week
        FROM posts GROUP BY dataset, text
    ) USING (dataset, text) WHERE sentiment <> 'Neutral'
), weeks AS (
    SELECT week, count(*) AS records, (sum(count(*)) OVER (ORDER BY week) - count(*))::BIGINT AS train_rows
    FROM dated GROUP BY week
), trained AS (
    SELECT week AS model FROM weeks WHERE train_rows > 200
), training AS (
    SELECT *, 1 AS alpha FROM dated JOIN trained ON week < model
), to_predict AS (
    SELECT *, model = (SELECT min(model) FROM trained) AS is_stale
    FROM dated JOIN trained ON week >= model WHERE week = model OR is_stale
), outcomes AS (
    SELECT week, count(*) FILTER (prediction = target AND week = model) AS correct,
        count(*) FILTER (prediction = target AND is_stale) AS stale_correct
    FROM $model_predictions GROUP BY week
)
SELECT week, records, train_rows, coalesce(terms, 0) AS trained_words, correct, stale_correct
FROM weeks LEFT JOIN outcomes USING (week)
LEFT JOIN (SELECT model AS week, count(*) AS terms FROM $model_vocabulary GROUP BY model) USING (week)
