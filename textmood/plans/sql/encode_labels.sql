-- Every rating's normalised label and its number.
SELECT *, if(label IS NULL, NULL, dense_rank() OVER (ORDER BY label NULLS LAST) - 1)::INT AS code
FROM (SELECT label_id, nullif(lower(trim(label, ' ')), '') AS label FROM post_labels)
