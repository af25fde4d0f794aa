-- Posts by hand label and lexicon class.
WITH raw_texts AS (
    SELECT DISTINCT post_id, text, hand_label FROM posts JOIN $resolve_hand_labels USING (post_id)
    WHERE text IS NOT NULL
)
SELECT hand_label, classes.sentiment, count(*) FILTER (scored.sentiment = classes.sentiment) AS n,
    n / nullif(count(post_id), 0) AS share
FROM $sentiments AS hand(hand_label) CROSS JOIN $sentiments AS classes
LEFT JOIN $scored_texts AS scored USING (hand_label) GROUP BY hand_label, classes.sentiment
