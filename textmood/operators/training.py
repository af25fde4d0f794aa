"""Train and evaluate Naive Bayes on weak labels from the lexicon.

Since the labels come from the lexicon, accuracy measures agreement with it, not with human annotators.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    size,
    struct,
    when,
    zeroifnull,
)

from textmood.functions.numbers import SPLIT_SEED, TEST_FRACTION, text_draw
from textmood.operators.evaluation import is_correct
from textmood.operators.features import (
    MAX_TERMS,
    TRAINING_ROW_THRESHOLD,
    sum_term_counts,
    get_class_columns,
    count_terms,
    limit_vocabulary,
    split_train_test,
    vocabulary_size,
    assign_weak_labels,
    with_terms,
)
from textmood.operators.frames import (
    broadcast_if_small,
    create_empty_df,
    stack_rows,
    join_group_totals,
)
from textmood.operators.naive_bayes import NaiveBayes
from textmood.operators.ranking import top_k
from textmood.operators.records import with_clean_text
from textmood.sources.scratch import materialize, with_row_ids

ALPHAS = (0.01, 0.1, 1.0, 10.0)
FOLDS = 5
PSEUDO_LABEL_SCHEMA = "post_id bigint, adopted_in int, target int, probability double"


def examples(
    scored: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Return the non-neutral records with ``target``, ``terms`` and ``is_test`` added."""
    return with_terms(split_train_test(assign_weak_labels(scored), test_fraction, seed))


def get_train_split(df: DataFrame) -> DataFrame:
    """Return the training examples."""
    return df.filter(~col("is_test"))


def get_test_split(df: DataFrame) -> DataFrame:
    """Return the test examples."""
    return df.filter(col("is_test"))


def materialize_if_trainable(
    df: DataFrame, gate: int = TRAINING_ROW_THRESHOLD
) -> DataFrame:
    """Materialize examples for reuse. Return an empty DataFrame unless there are more than ``gate`` rows."""
    materialized = materialize(df)
    return materialized if materialized.count() > gate else materialized.limit(0)


def fit_eligible_groups(
    df: DataFrame,
    by: Sequence[str] = (),
    gate: int = TRAINING_ROW_THRESHOLD,
    alpha: float = 1.0,
    max_terms: int = MAX_TERMS,
    sizes: DataFrame | None = None,
) -> NaiveBayes:
    """Fit on the training split of each group with more than ``gate`` examples across both splits.

    Pass materialized ``(*by, count)`` rows as ``sizes``, if available, to avoid recounting the groups.
    """
    if by:
        sizes = materialize(df.groupBy(*by).count()) if sizes is None else sizes
        eligible_groups = sizes.filter(col("count") > gate).select(*by)
        model = NaiveBayes.fit(
            join_group_totals(get_train_split(df), eligible_groups, by),
            by,
            alpha=alpha,
            max_terms=max_terms,
        )
        return NaiveBayes(materialize(model.table), model.by)
    model = NaiveBayes.fit(get_train_split(df), alpha=alpha, max_terms=max_terms)
    # The training split alone exceeds the threshold for all but tiny corpora, which avoids an extra scan.
    if sum(model.class_sizes) > gate or df.count() > gate:
        return model
    return NaiveBayes(model.table.limit(0))


def classify_texts(df: DataFrame, model: NaiveBayes) -> DataFrame:
    """Classify each row's raw ``text``, adding ``known_terms``, ``unknown_terms``, ``prediction`` and ``probability``.

    Only distinct terms are counted. Null text is treated as empty, and an untrained model returns no rows.
    """
    indexed = with_row_ids(df, "_row")
    texts = indexed.select("_row", coalesce("text", lit("")).alias("text"))
    features = with_terms(with_clean_text(texts, "words")).withColumn(
        "held", size(array_distinct("terms"))
    )
    unknown_terms = (col("held") - col("known_terms")).alias("unknown_terms")
    predictions = model.predict(
        features if model.is_trained else features.limit(0), ["_row", "held"]
    )
    results = predictions.select(
        "_row", "known_terms", unknown_terms, "prediction", "probability"
    )
    return indexed.drop(*results.columns[1:]).join(results, "_row").drop("_row")


def get_most_informative_terms(
    model: NaiveBayes, lexicon: DataFrame, k: int = 50
) -> DataFrame:
    """Return the top ``k`` terms per class by likelihood ratio, flagging those in the lexicon."""

    def build_term_stats(target: int) -> dict:
        target_count = col(f"records_{target}")
        other_count = col(f"records_{1 - target}")
        return {
            "target": target,
            "records": target_count,
            # Use a single division of exact values so that equal ratios tie exactly.
            "odds": (target_count + col("alpha")) / (other_count + col("alpha")),
            "log_ratio": log(
                col(f"likelihood_{target}") / col(f"likelihood_{1 - target}")
            ),
        }

    two_class_vocabulary = model.vocabulary.filter(
        (col("rows_0") > 0) & (col("rows_1") > 0)
    )
    term_stats = two_class_vocabulary.select(
        "term", stack_rows([build_term_stats(0), build_term_stats(1)])
    )
    top_terms = top_k(term_stats, ["target"], [desc("odds"), "term"], k)
    joined = top_terms.join(lexicon.select("word"), col("term") == col("word"), "left")
    in_lexicon = col("word").isNotNull().alias("in_lexicon")
    return joined.select("target", "place", "term", "records", "log_ratio", in_lexicon)


def compare_with_global_model(
    df: DataFrame, gate: int = TRAINING_ROW_THRESHOLD
) -> tuple[NaiveBayes, DataFrame]:
    """Fit a model per dataset with more than ``gate`` rows; return them with a comparison against a global model.

    Terms are counted once, by dataset, and the global model is fitted from the summed counts.
    """
    by = ["dataset"]
    split_sizes = df.groupBy(*by).agg(
        count_if(~col("is_test")).alias("train_rows"),
        count_if("is_test").alias("test_rows"),
    )
    eligible_groups = split_sizes.filter(
        col("train_rows") + col("test_rows") > gate
    ).select(*by)
    counts = materialize(count_terms(get_train_split(df), by))
    dataset_models = NaiveBayes.from_counts(
        materialize(
            join_group_totals(limit_vocabulary(counts, by), eligible_groups, by)
        ),
        by,
    )
    global_model = NaiveBayes.from_counts(
        limit_vocabulary(materialize(sum_term_counts(counts)))
    )

    def count_correct(model: NaiveBayes, name: str) -> DataFrame:
        predictions = model.predict(get_test_split(df), ["post_id", *by, "target"])
        return predictions.groupBy(*by).agg(count_if(is_correct()).alias(name))

    metrics = [
        vocabulary_size(dataset_models.counts, by),
        count_correct(dataset_models, "own"),
        count_correct(global_model, "shared"),
    ]
    comparison = reduce(
        lambda left, right: left.join(right, by, "left"), metrics, split_sizes
    ).select(
        *split_sizes.columns,
        zeroifnull("trained_words").alias("trained_words"),
        when(col("trained_words").isNotNull(), zeroifnull("own")).alias("own_correct"),
        zeroifnull("shared").alias("shared_correct"),
    )
    return dataset_models, comparison


def with_fold(df: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``fold``, derived from the raw ``text`` so that identical texts share a fold."""
    return df.withColumn("fold", (text_draw(col("text")) % folds).cast("int"))


def cross_validate(
    df: DataFrame, alphas: Sequence[float] = ALPHAS, folds: int = FOLDS
) -> DataFrame:
    """Compute the accuracy on each held-out ``fold`` for each smoothing value.

    This takes two passes regardless of the number of folds and values: a fold's training counts are the
    overall counts minus its own, and all smoothing values are scored in one join.
    """
    fold_counts = count_terms(df, ["fold"])
    count_columns = ["n", *get_class_columns(fold_counts)]

    def sum_other_folds(fold: int) -> dict:
        sums = {
            name: F.sum(when(col("fold") != fold, col(name))) for name in count_columns
        }
        return {"fold": fold, **sums}

    train_counts = fold_counts.groupBy("term").agg(
        stack_rows(sum_other_folds(fold) for fold in range(folds))
    )
    counts = limit_vocabulary(materialize(train_counts.filter(col("n") > 0)), ["fold"])
    model = NaiveBayes.from_counts(counts, ["fold"])
    results = materialize(
        model.predict_with_each(alphas, df, ["post_id", "fold", "target"])
        .groupBy("alpha", "fold")
        .agg(count("*").alias("n"), count_if(is_correct()).alias("correct"))
    )
    alpha_totals = results.groupBy("alpha").agg(F.sum("correct").alias("correct"))
    best_alpha = alpha_totals.agg(F.max(struct("correct", "alpha"))["alpha"]).scalar()
    return results.withColumns(
        {"accuracy": col("correct") / col("n"), "is_best": col("alpha") == best_alpha}
    )


def self_train(
    model: NaiveBayes,
    unlabeled: DataFrame,
    passes: int = 3,
    low: float = 0.05,
    high: float = 0.95,
) -> DataFrame:
    """Iteratively pseudo-label the ``(post_id, terms)`` rows predicted with high confidence and refit the model.

    The vocabulary stays fixed, and each refit only adds the counts of newly labeled rows. Returns the
    pseudo-labeled rows with their iteration (``adopted_in``), ``target`` and ``probability``.
    """
    label_batches = [create_empty_df(unlabeled.sparkSession, PSEUDO_LABEL_SCHEMA)]
    if not all(model.class_sizes):
        return label_batches[0]
    unlabeled = materialize(unlabeled.select("post_id", "terms"))
    vocabulary = broadcast_if_small(model.table.select("term"))
    is_confident = (col("known_terms") > 0) & (
        (col("probability") <= low) | (col("probability") >= high)
    )

    for iteration in range(1, passes + 1):
        confident_predictions = (
            model.predict(unlabeled, ["post_id"])
            .filter(is_confident)
            .withColumnRenamed("prediction", "target")
        )
        pseudo_labels = materialize(
            confident_predictions.select("post_id", "target", "probability")
        )
        label_batches.append(pseudo_labels.withColumn("adopted_in", lit(iteration)))
        if iteration < passes:
            new_counts = count_terms(unlabeled.join(pseudo_labels, "post_id")).join(
                vocabulary, "term", "left_semi"
            )
            model = NaiveBayes.from_counts(
                materialize(sum_term_counts(model.counts.unionByName(new_counts)))
            )
            unlabeled = unlabeled.join(pseudo_labels, "post_id", "left_anti")
    return reduce(DataFrame.unionByName, label_batches)
