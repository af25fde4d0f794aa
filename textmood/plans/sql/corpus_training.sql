-- The training side of the labelled records, as the input of one model.
SELECT *, 'corpus' AS model, 1 AS alpha FROM $labelled_records WHERE NOT is_test
