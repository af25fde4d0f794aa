-- The rows of occurrences(word) with their lemma, found by trying each ending swap on the word.
WITH words AS (
    SELECT DISTINCT word FROM occurrences
), swaps(plural, singular) AS (
    VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'),
        ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')
), candidates AS (
    SELECT word, word AS lemma FROM words
    UNION SELECT form, lemma FROM lemma_exceptions
    UNION SELECT word, left(word, length(word) - length(plural)) || singular
    FROM words JOIN swaps ON ends_with(word, plural) WHERE word NOT IN (SELECT form FROM lemma_exceptions)
), chosen AS (
    SELECT word, first(lemma ORDER BY length(lemma), lemma) AS lemma
    FROM candidates JOIN noun_lemmas USING (lemma) GROUP BY word
)
SELECT occurrences.*, coalesce(lemma, word) AS lemma FROM occurrences LEFT JOIN chosen USING (word)
