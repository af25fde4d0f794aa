-- Each class's fifty terms with the largest likelihood ratio.
WITH parameters AS $fit_naive_bayes
SELECT own.target, (row_number() OVER strongest)::INT AS place, own.term, own.records,
    ln(own.likelihood / other.likelihood) AS log_ratio, own.term IN (SELECT word FROM sentiment_lexicon) AS in_lexicon
FROM parameters AS own JOIN parameters AS other ON own.term = other.term AND own.target <> other.target
WINDOW strongest AS (PARTITION BY own.target ORDER BY (own.records + 1) / (other.records + 1) DESC, own.term)
QUALIFY place <= 50
