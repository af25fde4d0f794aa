-- The majority among each rater's latest valid rating of each post.
WITH ballots AS (
    SELECT post_id, sentiment FROM post_labels JOIN $sentiments ON lower(trim(label, ' ')) = lower(sentiment)
    QUALIFY row_number() OVER (PARTITION BY post_id, rater_id ORDER BY labelled_at DESC, label_id DESC) = 1
), tallies AS (
    SELECT post_id, sentiment, count(*) AS n, n = max(n) OVER (PARTITION BY post_id) AS leads
    FROM ballots GROUP BY post_id, sentiment
)
SELECT post_id, if(count(*) FILTER (leads) = 1, arg_max(sentiment, n), NULL) AS hand_label,
    sum(n)::BIGINT AS votes, max(n) AS top_votes
FROM tallies GROUP BY post_id
