"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from textmood.llm.shuffles import salted_join, store


def connected_components(
    pairs_df: DataFrame, edges_per_partition: int = 500_000
) -> DataFrame:
    """Return ``(doc_id, component_id)`` for every linked node except the minimum ID in each component.

    ``pairs_df`` is a materialized edge list with ID columns ``a`` and ``b``. Each partition is first
    reduced to stars locally. Merging them takes a number of iterations logarithmic in the longest path,
    never increases the edge count, and never collects a node's neighbors in a single task.
    """
    partitioned_df = pairs_df.select("a", "b").repartition(
        math.ceil(pairs_df.count() / edges_per_partition) or 1
    )
    edges_df = store(
        partitioned_df.mapInArrow(_local_star_edges, "high long, low long")
    )
    while not _is_star_forest(edges_df):
        edges_df = store(_small_star(store(_large_star(edges_df))))
    return edges_df.select(
        col("high").alias("doc_id"), col("low").alias("component_id")
    )


def _local_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root node to the minimum node reachable within this partition."""
    pairs = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    nodes, endpoints = np.unique(
        np.concatenate([np.zeros((0, 2), np.int64), *pairs]), return_inverse=True
    )
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = nodes != nodes[root]
    yield pa.record_batch({"high": nodes[is_non_root], "low": nodes[root[is_non_root]]})


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("points", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.sum("points").alias("points"), count("*").alias("degree")
    )
    return degrees_df.filter("points > 0 AND degree > 1").isEmpty()


def _with_min_neighbour(edges_df: DataFrame, end: str, other_end: str) -> DataFrame:
    """Add a ``smallest`` column with the minimum ID among each edge's ``end`` node and that node's neighbors."""
    min_neighbors_df = edges_df.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    key_counts_df = edges_df.groupBy(end).agg(count("*").alias("n"))
    joined_df = salted_join(
        edges_df,
        min_neighbors_df.withColumnRenamed("node", end),
        end,
        key_counts_df,
        by=other_end,
        how="left",
    )
    return joined_df.withColumn("smallest", coalesce("smallest", end))


def _large_star(edges_df: DataFrame) -> DataFrame:
    return (
        _with_min_neighbour(edges_df, "low", "high")
        .select("high", col("smallest").alias("low"))
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    endpoints = explode(array("high", "low")).alias("high")
    relinked_df = _with_min_neighbour(edges_df, "high", "low").select(
        endpoints, col("smallest").alias("low")
    )
    return relinked_df.filter("high > low").distinct()
