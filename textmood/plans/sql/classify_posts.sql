-- The stored model gives the same verdicts in one batch as on a stream.
FROM $stream_classify_posts
