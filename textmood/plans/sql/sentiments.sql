-- The three classes.
SELECT unnest(['Positive', 'Neutral', 'Negative']) AS sentiment
