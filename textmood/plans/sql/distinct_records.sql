-- The first post of each text in each dataset, with the number of posts that share the text.
SELECT post_id, dataset, text, app_lang, posted_at, count(*) OVER same_text AS copies
FROM $usable_posts
WINDOW same_text AS (PARTITION BY dataset, text)
QUALIFY post_id = min(post_id) OVER same_text
