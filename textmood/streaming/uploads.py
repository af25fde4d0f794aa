"""Streaming job that processes incoming CSV uploads."""

from functools import cached_property

from pyspark.sql import DataFrame

from textmood.functions.numbers import fingerprint
from textmood.operators.scoring import score_documents
from textmood.operators.shares import count_by_sentiment, sentiment_shares
from textmood.operators.uploads import ingest
from textmood.sources.keyed_table import TotalsTable
from textmood.streaming.job import StreamJob, deduplicate_stream


class UploadSummarizer(StreamJob):
    """Maintains each dataset's row count and class shares, deduplicating records across all files."""

    @cached_property
    def _counts(self) -> TotalsTable:
        schema = "dataset string, positive bigint, neutral bigint, negative bigint"
        return TotalsTable(
            self.spark, f"{self.output}/summary", schema, ["dataset"], compact_after=0
        )

    def select_new(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            ingest(stream).select(fingerprint("*").alias("key"), "dataset", "text"),
            "key",
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        scored = score_documents(batch, self.corpus.lexicon, "words")
        self._counts.upsert(count_by_sentiment(scored, ["dataset"]), batch_id)

    def result(self) -> DataFrame:
        return sentiment_shares(self._counts.read(), ["dataset"])
