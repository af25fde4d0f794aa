-- The priors and likelihoods of the corpus-wide model.
WITH training AS $corpus_training
SELECT target, term, records, likelihood, prior FROM $model_likelihoods WHERE term IS NOT NULL
