"""Jobs that train, save, evaluate and apply the Naive Bayes classifier."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from textmood.functions.sentiment import NEUTRAL
from textmood.functions.utc import utc_week
from textmood.operators import evaluation, training
from textmood.operators.analysis import build_evaluation_tables
from textmood.operators.features import (
    split_train_test,
    vocabulary_size,
    assign_weak_labels,
    with_terms,
)
from textmood.operators.naive_bayes import NaiveBayes
from textmood.operators.retraining import WeeklyModels
from textmood.operators.scoring import filter_sentiment, score_documents
from textmood.plans.corpus import Corpus
from textmood.plans.ingest import ingest_csv_files
from textmood.session import run_concurrently
from textmood.sources.models import load_model, load_or_fit, save_model
from textmood.sources.results import write_result, write_results
from textmood.sources.scratch import (
    keeping_only_result,
    materialize,
    materialize_by,
    resolve_output_dir,
    scratch_scope,
)
from textmood.sources.tables import Tables


def train_and_evaluate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the classifier, write its test set evaluation and return a summary row.

    With 200 or fewer non-neutral records, nothing is trained or written.
    """
    corpus = Corpus(spark, data_dir)
    output = resolve_output_dir(spark, output)
    with scratch_scope(spark):
        model = corpus.model
        predictions = materialize(corpus.predictions)
        if model.is_trained:
            save_model(model, output)
            write_results(spark, build_evaluation_tables(model, predictions), output)
        return spark.createDataFrame(
            _build_training_summary(model, predictions).toArrow()
        )


def _build_training_summary(model: NaiveBayes, predictions: DataFrame) -> DataFrame:
    return evaluation.count_outcomes(predictions).select(
        lit(model.is_trained).alias("trained"),
        lit(sum(model.class_sizes)).cast("long").alias("train_rows"),
        "test_rows",
        vocabulary_size(model.table).scalar().alias("trained_words"),
        *[name for name, *_ in evaluation.CONFUSION_CELLS],
        evaluation.balanced_accuracy().alias("auc"),
    )


@keeping_only_result
def load_or_fit_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict on the test set with a saved or newly fitted model, then again after a simulated restart.

    The second run gets no training rows, so its predictions show that the saved model is sufficient.
    """
    corpus, output = Corpus(spark, data_dir), resolve_output_dir(spark, output)
    test_examples = materialize(
        training.get_test_split(corpus.examples).select("post_id", "terms")
    )

    def run_prediction(run_number: int, fit: Callable[[], NaiveBayes]) -> DataFrame:
        model, source = load_or_fit(spark, output, fit)
        return model.predict(test_examples, ["post_id"]).select(
            lit(run_number).alias("run"),
            "post_id",
            lit(source).alias("model_source"),
            "prediction",
            "probability",
        )

    first_run = run_prediction(1, lambda: corpus.model)
    return first_run.unionByName(
        run_prediction(2, lambda: NaiveBayes.fit(corpus.examples.limit(0)))
    )


def classify_table(
    spark: SparkSession,
    data_dir: str,
    model_dir: str,
    table: str = "posts",
    output: str | None = None,
) -> DataFrame:
    """Apply the model in ``model_dir`` to any table with a ``text`` column, overwriting ``output/predictions``."""
    model = load_model(spark, model_dir)
    if model is None:
        raise FileNotFoundError(f"{model_dir} holds no trained model")
    return _write_predictions(
        spark.read.parquet(Tables(spark, data_dir).path(table)), model, output
    )


def classify_posts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify every valid post with the model in ``output``, fitting one only if none exists."""
    corpus = Corpus(spark, data_dir)
    output = resolve_output_dir(spark, output)
    model, _ = load_or_fit(spark, output, lambda: corpus.model)
    posts = corpus.posts.select("post_id", "dataset", "text").distinct()
    return _write_predictions(posts, model, output).select(
        "post_id", "dataset", "prediction", "probability"
    )


def classify_new_uploads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    upload_dir: str | None = None,
) -> DataFrame:
    """Classify the uploaded texts with the model in ``output``, fitting one on the posts only if none exists."""
    output = resolve_output_dir(spark, output)
    model, _ = load_or_fit(spark, output, lambda: Corpus(spark, data_dir).model)
    texts = (
        ingest_csv_files(spark, data_dir, upload_dir)
        .select("dataset", "text")
        .distinct()
    )
    return _write_predictions(texts, model, output)


def _write_predictions(
    texts: DataFrame, model: NaiveBayes, output: str | None
) -> DataFrame:
    output = resolve_output_dir(texts.sparkSession, output)
    with scratch_scope(texts.sparkSession):
        return write_result(
            training.classify_texts(texts, model), output, "predictions"
        )


def retrain_model_weekly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest weekly retraining by comparing each week's model with the initial model on that week's records.

    Each model is saved to ``output/weeks/YYYY-MM-DD``, where the date is the Monday of its week.
    """
    corpus, output = Corpus(spark, data_dir), resolve_output_dir(spark, output)
    first_seen_aggs = [
        F.min("post_id").alias("post_id"),
        utc_week(F.min("received_at")).alias("week"),
    ]
    with scratch_scope(spark):
        scored = score_documents(
            corpus.posts.groupBy("dataset", "text").agg(*first_seen_aggs),
            corpus.lexicon,
            "words",
        )
        labelled = with_terms(assign_weak_labels(scored)).select(
            "post_id", "week", "terms", "target"
        )
        models = WeeklyModels(materialize_by(labelled, "week"))
        save_tasks = [
            partial(save_model, models.model_of(week), f"{output}/weeks/{week}")
            for week in models.weeks
        ]
        run_concurrently(spark, save_tasks)
        return write_result(models.comparison(), output, "weekly_accuracy")


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model and return each class's prior and smoothed term likelihoods."""
    return Corpus(spark, data_dir).model.likelihoods()


def predict_test_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted class and Positive class probability for every test record."""
    return Corpus(spark, data_dir).predictions


def confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix as counts and as shares of the test set."""
    return evaluation.confusion_matrix(Corpus(spark, data_dir).predictions)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC curves and the area under them for hard predictions and predicted probabilities."""
    return evaluation.roc_curve(Corpus(spark, data_dir).predictions)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC for hard predictions and for predicted probabilities."""
    return evaluation.roc_auc(roc_points(spark, data_dir))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support on the test set."""
    return evaluation.classification_report(Corpus(spark, data_dir).predictions)


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check calibration by comparing predicted probabilities with observed rates in ten bins."""
    return evaluation.calibration(Corpus(spark, data_dir).predictions)


def informative_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most informative terms per class, flagging those in the lexicon."""
    corpus = Corpus(spark, data_dir)
    return training.get_most_informative_terms(corpus.model, corpus.lexicon.table)


def _prepare_model_and_neutral_records(corpus: Corpus) -> tuple[NaiveBayes, DataFrame]:
    """Return the fitted model and the Neutral records, scoring the corpus only once."""
    split_records = split_train_test(corpus.scored)
    scored = materialize(
        split_records.select(
            "post_id", "dataset", "clean_text", "polarity", "sentiment", "is_test"
        )
    )
    model = training.fit_eligible_groups(with_terms(assign_weak_labels(scored)))
    return model, with_terms(filter_sentiment(scored, NEUTRAL))


@keeping_only_result
def classify_neutral_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the records the lexicon scored as Neutral to find opinions it missed."""
    model, neutral = _prepare_model_and_neutral_records(Corpus(spark, data_dir))
    return model.predict(neutral, ["post_id", "dataset"]).drop("known_terms")


@keeping_only_result
def self_train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self-train on the most confident predictions and return the pseudo-labelled Neutral records."""
    return training.self_train(
        *_prepare_model_and_neutral_records(Corpus(spark, data_dir))
    )


@keeping_only_result
def per_dataset_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a classifier per large dataset, and compare each with the global model."""
    labelled = Corpus(spark, data_dir).examples.select(
        "post_id", "dataset", "terms", "target", "is_test"
    )
    models, comparison = training.compare_with_global_model(
        training.materialize_if_trainable(labelled)
    )
    save_model(models, resolve_output_dir(spark, output))
    return comparison


@keeping_only_result
def cross_validate_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the smoothing parameter from 0.01, 0.1, 1 and 10 by five-fold cross-validation."""
    labelled = training.with_fold(Corpus(spark, data_dir).examples)
    materialized = training.materialize_if_trainable(
        labelled.select("post_id", "terms", "target", "is_test", "fold")
    )
    return training.cross_validate(training.get_train_split(materialized))
