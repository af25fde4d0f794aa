-- Each class's 200 most frequent terms.
WITH counts AS (SELECT sentiment, term, count(*) AS n FROM $class_words GROUP BY ALL)
SELECT *, n / max(n) OVER (PARTITION BY sentiment) AS weight FROM counts
QUALIFY row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, term) <= 200
