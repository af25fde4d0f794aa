"""Jobs that incrementally update stored results with newly received posts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from textmood.operators.frames import broadcast_if_small
from textmood.operators.records import dedup_records, filter_valid_posts
from textmood.operators.scoring import score_documents
from textmood.operators.shares import class_distribution, count_by_sentiment
from textmood.plans.corpus import Corpus
from textmood.sources.record_store import RecordStore
from textmood.sources.results import publish_reports, read_report
from textmood.sources.scratch import materialize, resolve_output_dir, scratch_scope
from textmood.sources.tables import SCHEMAS


def _received_since(timestamp: str) -> Column:
    return col("received_at") >= lit(timestamp).cast("timestamp")


def publish_shares(
    corpus: Corpus, posts: DataFrame, output: str, run: int, keep_others: bool
) -> None:
    """Publish the class shares of the datasets in ``posts``, tagged with the run number."""
    scored = score_documents(
        dedup_records(posts, corpus.tables["datasets"]), corpus.lexicon, "words"
    )
    report = class_distribution(count_by_sentiment(scored, ["dataset"]), ["dataset"])
    publish_reports(
        {"class_shares": report.withColumn("run", lit(run))},
        output,
        "sentiment_report",
        keep_others,
    )


def refresh_shares(corpus: Corpus, output: str, since: str, run: int) -> None:
    """Recompute datasets with rows received at or after ``since``, leaving other partitions unchanged."""
    posts = corpus.tables["posts"]
    with scratch_scope(posts.sparkSession):
        changed_datasets = materialize(
            posts.filter(_received_since(since)).select("dataset").distinct()
        )
        affected_posts = posts.join(
            broadcast_if_small(changed_datasets), "dataset", "left_semi"
        )
        publish_shares(corpus, affected_posts, output, run, keep_others=True)


def read_published_shares(spark: SparkSession, output: str) -> DataFrame:
    """Read each dataset's published class shares, with the number of the run that last wrote them."""
    schema = "sentiment string, n bigint, pct double, run int"
    return read_report(spark, output, "sentiment_report", "class_shares", schema)


def republish_results(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = "2025-04-27T00:00:00Z",
) -> DataFrame:
    """Publish the class shares as of ``since``, refresh the datasets with newer posts and return the result."""
    corpus = Corpus(spark, data_dir)
    output = resolve_output_dir(spark, output)
    initial_posts = corpus.tables["posts"].filter(~_received_since(since))
    publish_shares(corpus, initial_posts, output, run=1, keep_others=False)
    refresh_shares(corpus, output, since, run=2)
    return read_published_shares(spark, output)


def refresh_results(
    spark: SparkSession, data_dir: str, output: str, since: str
) -> DataFrame:
    """Refresh the class shares in ``output`` only for datasets with posts received at or after ``since``."""
    last_run = read_published_shares(spark, output).agg(F.max("run")).first()[0] or 0
    refresh_shares(Corpus(spark, data_dir), output, since, last_run + 1)
    return read_published_shares(spark, output)


def merge_delivery(
    spark: SparkSession, data_dir: str, delivery: str, output: str
) -> DataFrame:
    """Upsert a batch of posts into the scored records in ``output`` and return all stored records."""
    corpus = Corpus(spark, data_dir)
    store = RecordStore(spark, output)
    posts = spark.read.schema(SCHEMAS["posts"]).parquet(delivery)
    store.merge(filter_valid_posts(posts, corpus.tables["datasets"]), corpus.lexicon)
    return store.read()


def merge_new_posts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = "2025-04-21T00:00:00Z",
) -> DataFrame:
    """Store the scored records as of ``since``, then upsert newer posts without rescoring everything.

    The newer posts are merged twice to simulate a retry; the second merge is a no-op.
    """
    corpus = Corpus(spark, data_dir)
    store = RecordStore(spark, resolve_output_dir(spark, output))
    new_posts = corpus.posts.filter(_received_since(since))
    for posts in (corpus.posts.filter(~_received_since(since)), new_posts, new_posts):
        store.merge(posts, corpus.lexicon)
    return store.read().drop("text", "subjectivity")
