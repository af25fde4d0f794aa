"""Streaming jobs that process incoming posts."""

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from textmood.functions.numbers import fingerprint, snap_to_zero
from textmood.functions.sentiment import class_counts, class_total
from textmood.functions.utc import utc_hour
from textmood.operators.features import (
    TRAINING_ROW_THRESHOLD,
    count_terms,
    is_intercept,
    limit_vocabulary,
    with_terms,
)
from textmood.operators.frames import create_empty_df
from textmood.operators.naive_bayes import NaiveBayes
from textmood.operators.records import filter_valid_posts, with_clean_text
from textmood.operators.scoring import SCORED_SCHEMA, score_documents
from textmood.operators.training import examples, get_train_split
from textmood.operators.words import word_counts
from textmood.plans.corpus import Corpus
from textmood.sources.files import list_complete_folders, write_table
from textmood.sources.keyed_table import TotalsTable
from textmood.sources.models import MAX_RETAINED_MODELS, load_model, save_model
from textmood.sources.scratch import materialize
from textmood.sources.tables import SCHEMAS
from textmood.streaming.job import StreamJob, deduplicate_stream

LIKELIHOOD_SCHEMA = (
    "target int, term string, records bigint, likelihood double, prior double"
)


def watch_posts(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream posts from the Parquet files in a directory. ``options`` are passed to Spark's file source."""
    return spark.readStream.schema(SCHEMAS["posts"]).options(**options).parquet(folder)


def _deduplicate_posts(stream: DataFrame, corpus: Corpus) -> DataFrame:
    valid_posts = filter_valid_posts(stream, corpus.tables["datasets"])
    return valid_posts.select("post_id", "dataset", "text", "posted_at").dropDuplicates(
        ["post_id"]
    )


def _deduplicate_records(stream: DataFrame, corpus: Corpus) -> DataFrame:
    valid_posts = filter_valid_posts(stream, corpus.tables["datasets"])
    return deduplicate_stream(
        valid_posts.select(fingerprint("dataset", "text").alias("key"), "text"), "key"
    )


class PostAppender(StreamJob):
    """Appends one row per post to the Parquet table ``output/table``, partitioned by batch id."""

    schema: str

    @abstractmethod
    def describe(self, posts: DataFrame) -> DataFrame:
        """Return the rows to append, which must include all columns of ``schema``."""

    def select_new(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_posts(stream, self.corpus)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        columns = create_empty_df(self.spark, self.schema).columns
        write_table(
            self.describe(batch).select(*columns),
            f"{self.output}/table/batch={batch_id}",
        )

    def result(self) -> DataFrame:
        batch_dirs = list_complete_folders(self.spark, f"{self.output}/table")
        return self.spark.read.schema(self.schema).parquet(*batch_dirs)


class PostScorer(PostAppender):
    """Cleans and scores every post once."""

    schema = SCORED_SCHEMA

    def describe(self, posts: DataFrame) -> DataFrame:
        return score_documents(posts, self.corpus.lexicon)


class PostClassifier(PostAppender):
    """Classifies every post once with a trained model."""

    schema = "post_id bigint, dataset string, prediction int, probability double"

    def __init__(
        self, corpus: Corpus, output: str, model: NaiveBayes, partitions: int = 0
    ) -> None:
        super().__init__(corpus, output, partitions)
        self._model = model

    def describe(self, posts: DataFrame) -> DataFrame:
        return self._model.predict(
            with_terms(with_clean_text(posts, "words")), ["post_id", "dataset"]
        )


class HourlySentimentAggregator(StreamJob):
    """Maintains class counts and mean polarity per dataset and event-time hour; late posts update their hour."""

    @cached_property
    def _hours(self) -> TotalsTable:
        schema = (
            "dataset string, hour_start timestamp, "
            "positive bigint, neutral bigint, negative bigint, polarity_sum double"
        )
        return TotalsTable(
            self.spark, f"{self.output}/hours", schema, ["dataset", "hour_start"]
        )

    def select_new(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_posts(
            stream.filter(col("posted_at").isNotNull()), self.corpus
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        scored = score_documents(batch, self.corpus.lexicon, "words")
        hourly_groups = scored.groupBy(
            "dataset", utc_hour(col("posted_at")).alias("hour_start")
        )
        self._hours.upsert(
            hourly_groups.agg(*class_counts(), F.sum("polarity").alias("polarity_sum")),
            batch_id,
        )

    def result(self) -> DataFrame:
        mean = snap_to_zero(col("polarity_sum") / class_total())
        return self._hours.read().withColumn("mean_polarity", mean).drop("polarity_sum")


class WordCounter(StreamJob):
    """Maintains lemma counts per class, deduplicating texts within each dataset."""

    @cached_property
    def _counts(self) -> TotalsTable:
        schema = "sentiment string, lemma string, n bigint"
        return TotalsTable(
            self.spark, f"{self.output}/counts", schema, ["sentiment", "lemma"]
        )

    def select_new(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_records(stream, self.corpus)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        counts = word_counts(
            score_documents(batch, self.corpus.lexicon, "words"), ["sentiment"]
        )
        self._counts.upsert(
            self.corpus.lemmatizer.merge_counts(counts, ["sentiment"]), batch_id
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class ModelUpdater(StreamJob):
    """Trains the classifier incrementally on new records, without rereading earlier posts.

    Counts are stored for all terms, even beyond the vocabulary cap, so a term that enters the vocabulary later
    has complete counts. Above the training threshold, every batch saves a model and the latest ``keep`` are retained.
    """

    def __init__(
        self,
        corpus: Corpus,
        output: str,
        partitions: int = 0,
        keep: int = MAX_RETAINED_MODELS,
    ) -> None:
        super().__init__(corpus, output, partitions)
        self._keep = keep

    @cached_property
    def _counts(self) -> TotalsTable:
        schema = (
            "is_test boolean, term string, n bigint, records_0 bigint, records_1 bigint"
        )
        return TotalsTable(
            self.spark, f"{self.output}/counts", schema, ["is_test", "term"]
        )

    def select_new(self, stream: DataFrame) -> DataFrame:
        return _deduplicate_records(stream, self.corpus)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_examples = examples(score_documents(batch, self.corpus.lexicon, "words"))
        # Test records count towards the training threshold through the intercept, but contribute no terms.
        masked = batch_examples.withColumn(
            "terms", when(col("is_test"), array()).otherwise(col("terms"))
        )
        self._counts.upsert(count_terms(masked, ["is_test"]), batch_id)

        counts = materialize(self._counts.read())
        if (
            counts.filter(is_intercept()).agg(F.sum("n")).first()[0] or 0
        ) > TRAINING_ROW_THRESHOLD:
            train_counts = get_train_split(counts).drop("is_test")
            save_model(
                NaiveBayes.from_counts(limit_vocabulary(train_counts)),
                self.output,
                self._keep,
            )

    def model(self) -> NaiveBayes | None:
        """Load the latest fully written model, or return ``None`` if the training threshold has not been exceeded."""
        return load_model(self.spark, self.output)

    def result(self) -> DataFrame:
        model = self.model()
        return (
            model.likelihoods()
            if model
            else create_empty_df(self.spark, LIKELIHOOD_SCHEMA)
        )
