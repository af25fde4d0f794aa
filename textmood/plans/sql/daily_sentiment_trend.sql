-- Class counts and mean polarity per dataset and day, with the mean of the last seven days.
WITH records AS (
    SELECT *, (posted_at AT TIME ZONE 'UTC')::DATE AS day FROM $scored_records WHERE posted_at IS NOT NULL
), days AS (
    SELECT dataset, day, $CLASS_COUNTS, $MEAN_POLARITY FROM records GROUP BY dataset, day
)
SELECT days.*, if(abs(avg(polarity)) < 5e-7, 0, avg(polarity)) AS trailing_polarity
FROM days JOIN records ON records.dataset = days.dataset AND records.day BETWEEN days.day - 6 AND days.day
GROUP BY ALL
