"""Shared support for streaming jobs: deduplication by key and exactly-once batch processing.

Duplicates can arrive arbitrarily late, so keys stay in the RocksDB state store indefinitely, with no
watermark that could drop late rows. After a restart, Spark replays the unfinished micro-batch with
the same rows and batch id. Jobs store their results under that id, which makes replays idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from textmood.plans.corpus import Corpus
from textmood.session import session_settings
from textmood.sources.scratch import scratch_scope

_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each value of ``key`` over the lifetime of the stream.

    ``dropDuplicates`` shuffles all rows with the same key to one task. Deduplicating within each Arrow
    batch first prevents skew from hot keys, such as a text that makes up a third of the stream.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), value_set=batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables under ``output`` using the dictionaries of ``corpus``.

    The checkpoint is also stored in ``output``, so a new instance with the same directory resumes from it.
    The first run fixes the number of state ``partitions``, which defaults to the session's shuffle partitions.
    """

    def __init__(self, corpus: Corpus, output: str, partitions: int = 0) -> None:
        self.corpus = corpus
        self.spark = corpus.tables.spark
        self.output = output
        self._sizing = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )

    @abstractmethod
    def select_new(self, stream: DataFrame) -> DataFrame:
        """Return the incoming rows that have not been seen before."""

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the results of a micro-batch, reading it exactly once. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result stored so far."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as ``"1 minute"``, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.select_new(stream)
            .writeStream.foreachBatch(self._apply_in_scope)
            .trigger(**trigger)
        )
        with session_settings(self.spark, _STREAM_SETTINGS | self._sizing):
            return writer.start(checkpointLocation=f"{self.output}/checkpoint")

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _apply_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply_batch(batch, batch_id)
