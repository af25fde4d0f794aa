-- The scored records with the first and last arrival of each.
WITH arrivals AS (
    SELECT min(post_id) AS post_id, min(received_at) AS first_received, max(received_at) AS last_received
    FROM posts GROUP BY dataset, text
)
SELECT post_id, dataset, copies, polarity, sentiment, first_received, last_received
FROM $scored_records JOIN arrivals USING (post_id)
