-- The words that negate the next hit.
SELECT unnest(['no', 'not', 'never']) AS negation
