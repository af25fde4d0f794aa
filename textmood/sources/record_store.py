"""Persistent table of scored records, updated incrementally from batches of posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from textmood.functions.cleaning import clean_text
from textmood.operators.records import get_distinct_keyed_texts, record_key
from textmood.operators.scoring import SCORE_COLUMNS, Lexicon
from textmood.sources.keyed_table import KeyedTable
from textmood.sources.scratch import materialize, scratch_scope

RECORD_SCHEMA = (
    "record_key binary, post_id bigint, dataset string, text string, copies bigint, "
    "polarity double, subjectivity double, sentiment string, "
    "first_received timestamp, last_received timestamp"
)

# These two constants define the partition layout, so they must not change once a store has been written.
NUM_PARTITIONS = 32
ID_RANGE_BITS = 20


class RecordStore:
    """Stores one scored row per ``(dataset, text)`` and a ledger of processed post ids.

    The ids are in a separate table because a single text can have billions of them. A merge writes
    the ledger first and the records last, and a version is committed only once its records are complete,
    so a merge interrupted at any point is safe to retry.

    The ledger is partitioned by id range and the records by key hash. A merge reads only the
    partitions affected by its batch, and never reads the stored texts.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        key_partition = pmod(F.hash("record_key"), lit(NUM_PARTITIONS))
        id_partition = pmod(
            shiftright("post_id", ID_RANGE_BITS), lit(NUM_PARTITIONS**2)
        )
        self._records = KeyedTable(
            spark,
            f"{output}/records",
            RECORD_SCHEMA,
            ["record_key"],
            part=key_partition,
        )
        self._ledger = KeyedTable(
            spark,
            f"{output}/counted_posts",
            "post_id bigint",
            ["post_id"],
            part=id_partition,
        )

    def read(self) -> DataFrame:
        """Return all stored records."""
        return self._records.read().drop("record_key")

    def merge(self, posts: DataFrame, lexicon: Lexicon) -> None:
        """Upsert valid posts, skipping already processed ids and scoring only new texts."""
        with scratch_scope(posts.sparkSession):
            version = self._records.next_version()
            new_posts = materialize(
                posts.select("post_id", record_key(), "received_at").distinct()
            )
            if version:
                new_posts = materialize(
                    new_posts.join(
                        self._ledger.matching(new_posts, version),
                        "post_id",
                        "left_anti",
                    )
                )
            if not new_posts.isEmpty():
                self._ledger.upsert(new_posts, version)
                self._records.upsert(
                    self._merged(new_posts, get_distinct_keyed_texts(posts), lexicon),
                    version,
                )

    def _merged(
        self, new_posts: DataFrame, texts: DataFrame, lexicon: Lexicon
    ) -> DataFrame:
        """Aggregate new posts by record key and merge them with the matching stored records."""
        batch_stats = new_posts.groupBy("record_key").agg(
            F.min("post_id").alias("post_id"),
            count("*").alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        stored = self._records.matching(new_posts).drop("dataset", "text")
        existing = stored.select("record_key", struct("*").alias("known"))
        joined = texts.join(batch_stats, "record_key").join(
            existing, "record_key", "left"
        )
        unscored_text = when(col("known").isNull(), col("text"))
        return lexicon.score_text(
            joined, clean_text(unscored_text, "words")
        ).withColumns(
            {
                "post_id": least("post_id", "known.post_id"),
                "copies": col("copies") + zeroifnull("known.copies"),
                "first_received": least("first_received", "known.first_received"),
                "last_received": greatest("last_received", "known.last_received"),
                **{name: coalesce(f"known.{name}", name) for name in SCORE_COLUMNS},
            }
        )
