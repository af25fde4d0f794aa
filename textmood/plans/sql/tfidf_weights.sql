-- Unit-length TF-IDF vectors in long form.
WITH frequencies AS (
    SELECT post_id, term, is_test, count(*) AS tf
    FROM (SELECT post_id, is_test, unnest($TERMS) AS term FROM $labelled_records) GROUP BY ALL
)
SELECT frequencies.*, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY post_id)) AS weight
FROM frequencies JOIN $fit_vocabulary USING (term)
