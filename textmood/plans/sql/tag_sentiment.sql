-- The sentiment around every mention and hashtag.
WITH records AS $scored_records, tags AS (
    SELECT post_id, 'mention' AS kind, lower(unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1))) AS tag
    FROM records
    UNION SELECT post_id, 'hashtag', lower(unnest(regexp_extract_all(text, '#([$WORD]+)', 1))) FROM records
)
SELECT kind, tag, $CLASS_COUNTS, $MEAN_POLARITY FROM tags JOIN records USING (post_id) GROUP BY kind, tag
