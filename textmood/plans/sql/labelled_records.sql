-- The non-neutral records with their target, draw and side; none unless there are over 200.
SELECT *, (polarity > 0)::INT AS target, $DRAW AS draw, draw / 4294967296 < 0.05 AS is_test
FROM $scored_records WHERE sentiment <> 'Neutral' QUALIFY count(*) OVER () > 200
