-- A model trained batch by batch equals the one fitted at once.
FROM $fit_naive_bayes
