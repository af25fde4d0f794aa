-- Class counts and mean polarity per dataset and hour of posting.
WITH raw_texts AS (FROM $usable_posts WHERE posted_at IS NOT NULL)
SELECT dataset, date_trunc('hour', posted_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    $CLASS_COUNTS, $MEAN_POLARITY
FROM $scored_texts GROUP BY dataset, hour_start
