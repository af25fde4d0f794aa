"""Topic modeling of non-neutral records with a mixture of unigrams (Nigam et al., Machine Learning 2000).

Short texts usually cover one subject, so each record is assigned one topic. Weights are stored in a table
with one row per lemma, and records are packed once into blocks with dictionary-encoded lemmas. Each
expectation-maximisation (EM) iteration joins the weights to each block's lemmas, scores the block in one
task and sums the new weights by lemma. A lemma therefore needs one row per block rather than per record.
Every iteration uses all lemmas and records, and only a few totals per topic are collected to the driver.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    lit,
    log,
    pmod,
    rint,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from textmood.operators.features import INTERCEPT
from textmood.operators.frames import stack_rows, unnest, join_group_totals
from textmood.operators.ranking import top_k
from textmood.sources.scratch import materialize

TOPICS = 10
NUM_PASSES = 12
TOP_LEMMAS = 10
SMOOTHING = 0.1

# Target number of lemma entries across all records in a block, which bounds memory use per task.
BLOCK_ENTRIES = 2_000_000

_GROUP_COLUMNS = ["dataset", "sentiment"]
_QUANTIZATION_SCALE = 2**16
_BLOCK_SCHEMA = "block long, lemmas array<string>, entries array<int>, post_starts array<int>, record_starts array<int>"


def discover_topics(
    words: DataFrame, k: int = TOPICS, passes: int = NUM_PASSES
) -> DataFrame:
    """Fit topics to ``(post_id, dataset, sentiment, lemma)`` rows and count ``records`` per group and ``topic``.

    ``lemmas`` holds the topic's top words, and ``share`` sums to 1 within each dataset and class.
    Records whose only lemma is null are counted as unassigned, with a null topic and no lemmas.
    """
    # Every record contains the intercept, so its weights are the topic sizes.
    bag = array_append(collect_set("lemma"), INTERCEPT).alias("bag")
    records = materialize(words.groupBy("post_id", *_GROUP_COLUMNS).agg(bag))
    nonempty_records = records.filter(size("bag") > 1)
    blocks = _build_blocks(nonempty_records)

    doc_frequencies = (
        unnest(nonempty_records, [], col("bag"), "lemma").groupBy("lemma").count()
    )
    # Initialize topics almost identically so they diverge on the dominant corpus themes rather than on noise.
    jitter_factors = [
        1 + pmod(xxhash64("lemma", lit(topic)), lit(256)) / 1024 for topic in range(k)
    ]
    model = _Mixture(
        doc_frequencies, [col("count") * factor for factor in jitter_factors]
    )
    for _ in range(passes):
        model = model.refitted(blocks)

    unassigned = records.filter(size("bag") == 1).select(*_GROUP_COLUMNS)
    assignments = model.assign(blocks).unionByName(unassigned, allowMissingColumns=True)
    counts = materialize(
        assignments.groupBy(*_GROUP_COLUMNS, "topic").agg(count("*").alias("records"))
    )
    totals = counts.groupBy(*_GROUP_COLUMNS).agg(F.sum("records").alias("total"))
    summary = (
        join_group_totals(counts, totals, _GROUP_COLUMNS)
        .join(model.captions(), "topic", "left")
        .fillna("", "lemmas")
    )
    return summary.select(
        *_GROUP_COLUMNS,
        "topic",
        "lemmas",
        "records",
        (col("records") / col("total")).alias("share"),
    )


def _quantize(value: Column) -> Column:
    """Round to a multiple of a power of two so that sums are exact and independent of partitioning."""
    return rint(value * _QUANTIZATION_SCALE) / _QUANTIZATION_SCALE


def _build_blocks(records: DataFrame) -> DataFrame:
    """Pack records into blocks and materialize them, one row per block.

    ``entries`` holds the concatenated bags of words as indices into ``lemmas``. ``record_starts`` and ``post_starts``
    are the offsets of each record and post id in ``entries``, and ``groups`` holds each record's dataset and class.
    """

    def pack_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("post_id")
        bags = table["bag"].combine_chunks()
        entries = bags.flatten().dictionary_encode()
        offsets = bags.offsets[:-1]
        post_indices = (
            table["post_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        columns = {
            "lemmas": entries.dictionary,
            "entries": entries.indices,
            "post_starts": offsets.filter(np.diff(post_indices, prepend=-1) != 0),
            "record_starts": offsets,
            "groups": table["group"].combine_chunks(),
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
        return pa.table({"block": table["block"][:1], **list_columns})

    total_entries = records.agg(F.sum(size("bag"))).first()[0] or 0
    num_blocks = max(
        records.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_entries / BLOCK_ENTRIES),
    )
    block_id = pmod(xxhash64("post_id"), lit(num_blocks)).alias("block")
    bucketed = records.select(
        block_id, "post_id", struct(*_GROUP_COLUMNS).alias("group"), "bag"
    )
    schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
        "groups", ArrayType(bucketed.schema["group"].dataType)
    )
    return materialize(bucketed.groupBy("block").applyInArrow(pack_block, schema))


def _get_list_values(block: pa.Table, name: str) -> pa.Array:
    return block[name][0].values


def _scores(
    block: pa.Table, logs: Sequence[np.ndarray], offsets_column: str
) -> np.ndarray:
    """Return the joint log probability of each bag of words and topic, with one row per topic."""
    entries = _get_list_values(block, "entries").to_numpy().astype(np.intp)
    return np.stack(
        [
            np.add.reduceat(
                log_weights[entries], _get_list_values(block, offsets_column).to_numpy()
            )
            for log_weights in logs
        ]
    )


def _compute_expected_counts(
    block: pa.Table, lemmas: pa.ChunkedArray, logs: Sequence[np.ndarray]
) -> list:
    scores = _scores(block, logs, "post_starts")
    exp_scores = np.exp(scores - scores.max(axis=0))
    posteriors = (
        np.rint(exp_scores / sum(exp_scores) * _QUANTIZATION_SCALE)
        / _QUANTIZATION_SCALE
    )
    entries = _get_list_values(block, "entries").to_numpy().astype(np.intp)
    sizes = np.diff(
        _get_list_values(block, "post_starts").to_numpy(), append=len(entries)
    )
    return [
        lemmas,
        *[
            np.bincount(entries, np.repeat(topic_posteriors, sizes))
            for topic_posteriors in posteriors
        ],
    ]


def _assign_topics(
    block: pa.Table, _: pa.ChunkedArray, logs: Sequence[np.ndarray]
) -> list:
    return [
        *_get_list_values(block, "groups").flatten(),
        _scores(block, logs, "record_starts").argmax(axis=0).astype(np.int32),
    ]


class _Mixture:
    """Mixture model that stores the expected document frequency of each lemma in each topic."""

    def __init__(self, lemmas: DataFrame, weights: Sequence[Column]) -> None:
        self._names = [f"topic_{topic}" for topic in range(len(weights))]
        self._table = materialize(
            lemmas.select("lemma", *weights).toDF("lemma", *self._names)
        )
        self._is_word = col("lemma") != INTERCEPT
        sums = [zeroifnull(F.sum(name)) for name in self._names]
        vocab_size, *totals = (
            self._table.filter(self._is_word).agg(count("*"), *sums).first()
        )
        self._masses = [total + SMOOTHING * max(vocab_size, 1) for total in totals]

    def refitted(self, blocks: DataFrame) -> "_Mixture":
        """Return the model after one EM iteration, which soft-assigns records to topics by posterior probability."""
        block_counts = self._apply(
            _compute_expected_counts,
            blocks,
            ["entries", "post_starts"],
            self._table.schema,
        )
        counts = block_counts.groupBy("lemma").agg(
            *[F.sum(name).alias(name) for name in self._names]
        )
        return _Mixture(counts, list(map(col, self._names)))

    def assign(self, blocks: DataFrame) -> DataFrame:
        """Return each record's group and most likely ``topic``. Ties go to the lowest topic index."""
        schema = StructType([*blocks.schema["groups"].dataType.elementType]).add(
            "topic", "integer"
        )
        return self._apply(
            _assign_topics, blocks, ["entries", "record_starts", "groups"], schema
        )

    def captions(self) -> DataFrame:
        """Return each topic's top ``lemmas``, favoring frequent, topic-specific words over those common to all topics."""
        overall_prob = sum(col(name) + SMOOTHING for name in self._names) / sum(
            self._masses
        )
        topic_probs = [
            (col(name) + SMOOTHING) / mass
            for name, mass in zip(self._names, self._masses)
        ]
        rows = stack_rows(
            {"topic": topic, "merit": prob * log(prob / overall_prob)}
            for topic, prob in enumerate(topic_probs)
        )
        lemma_scores = self._table.filter(self._is_word).select("lemma", rows)
        top_lemmas = top_k(
            lemma_scores, ["topic"], [desc("merit"), "lemma"], TOP_LEMMAS
        )
        sorted_lemmas = sort_array(collect_list(struct("place", "lemma")))["lemma"]
        return top_lemmas.groupBy("topic").agg(
            array_join(sorted_lemmas, " ").alias("lemmas")
        )

    def _apply(
        self,
        kernel: Callable,
        blocks: DataFrame,
        input_columns: Sequence[str],
        schema: StructType,
    ) -> DataFrame:
        """Run ``kernel(block, lemmas, logs)`` on each block and its lemmas' log weights, returning the output columns."""
        topic_columns = self._names
        output_columns = schema.names

        def apply_kernel(block: pa.Table, weights: pa.Table) -> pa.Table:
            weights = weights.sort_by("pos")
            return pa.table(
                kernel(
                    block,
                    weights["lemma"],
                    [weights[name].to_numpy() for name in topic_columns],
                ),
                output_columns,
            )

        log_weights = {
            name: _quantize(
                log(col(name) + SMOOTHING)
                - when(self._is_word, math.log(mass)).otherwise(0)
            )
            for name, mass in zip(self._names, self._masses)
        }
        # Both sides of the cogroup come from the same DataFrame, so rename one key to avoid ambiguity.
        block_lemmas = unnest(
            blocks.withColumnRenamed("block", "holder"),
            ["holder"],
            col("lemmas"),
            "lemma",
        )
        weights = block_lemmas.join(
            self._table.withColumns(log_weights), "lemma"
        ).groupBy("holder")
        return (
            blocks.select("block", *input_columns)
            .groupBy("block")
            .cogroup(weights)
            .applyInArrow(apply_kernel, schema)
        )
