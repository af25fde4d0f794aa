-- Each post once, unless its text is null or its dataset's header.
SELECT DISTINCT posts.* FROM posts LEFT JOIN datasets USING (dataset)
WHERE text IS NOT NULL AND text IS DISTINCT FROM header
