"""k-means (Lloyd, 1982) over L2-normalised TF-IDF vectors.

Unlike MLlib's, it initialises clusters from a hash of each vector, so results do not depend on partitioning
or row order, and it reseeds empty clusters as long as there are enough distinct vectors.

Centroids are stored as a matrix with one row per cluster: the centroid, followed by its squared norm. An
empty cluster has a row of zeros, and an all-zero matrix selects hash-based initialisation.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, rint, size, transform, xxhash64

from textmood.functions.numbers import fingerprint
from textmood.operators.frames import create_empty_df
from textmood.operators.vectors import SparseBlock, SparseMatrix, map_blocks

CLUSTERS = 10
CLUSTER_SCHEMA = "post_id bigint, cluster int, distance double"

# The algorithm has converged when at most this fraction of rows would be reassigned.
CONVERGENCE_THRESHOLD = 0.02
MAX_ITERATIONS = 100

# With at least BALANCED_FROM distinct vectors, no cluster may contain more than LARGEST_SHARE of them.
BALANCED_FROM, LARGEST_SHARE = 1000, 0.8

# Round distances to this many decimals so that floating-point error does not affect comparisons.
DECIMALS = 9


def cluster_vectors(
    vectors: DataFrame,
    dimension: int,
    k: int = CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Assign each non-zero vector a zero-based ``cluster`` and its squared ``distance`` to that cluster's mean.

    Raises ``RuntimeError`` if the clusters are not both converged and balanced after ``max_iterations``.
    """
    nonzero = vectors.select("post_id", "indices", "weights").filter(
        size("indices") > 0
    )
    if nonzero.isEmpty():
        return create_empty_df(vectors.sparkSession, CLUSTER_SCHEMA)

    with SparseMatrix(
        _flag_first_occurrence(nonzero).withColumn(
            "start", pmod(xxhash64("indices"), lit(k))
        )
    ) as matrix:
        # Loop invariant: `means` and `distinct_counts` describe the clusters assigned using `centroids`.
        centroids = np.zeros((k, dimension + 1))
        means, distinct_counts, _ = _update_centroids(matrix, centroids, centroids)
        for _ in range(max_iterations):
            next_centroids = _reseed_empty_clusters(matrix, means)
            next_means, next_distinct_counts, reassigned_fraction = _update_centroids(
                matrix, next_centroids, centroids
            )
            if (
                centroids.any()
                and next_centroids is means
                and reassigned_fraction <= CONVERGENCE_THRESHOLD
            ):
                if (
                    k == 1
                    or distinct_counts.sum() < BALANCED_FROM
                    or distinct_counts.max() <= LARGEST_SHARE * distinct_counts.sum()
                ):
                    return map_blocks(
                        nonzero,
                        _build_assignment_columns,
                        (centroids, means),
                        CLUSTER_SCHEMA,
                    )
                next_centroids = _split_cluster(means, distinct_counts.argmax())
                next_means, next_distinct_counts, _ = _update_centroids(
                    matrix, next_centroids, centroids
                )
            centroids, means, distinct_counts = (
                next_centroids,
                next_means,
                next_distinct_counts,
            )
    raise RuntimeError(
        f"the clusters are not settled and balanced within {max_iterations} iterations"
    )


def _flag_first_occurrence(vectors: DataFrame) -> DataFrame:
    """Add ``is_first``, which is true for the lowest ``post_id`` of each distinct vector."""
    vector_hash = fingerprint(
        "indices",
        transform("weights", lambda weight: rint(weight * 10**DECIMALS).cast("long")),
    )
    first_ids = vectors.groupBy(vector_hash).agg(F.min("post_id").alias("post_id"))
    return vectors.join(
        first_ids.select("post_id", lit(True).alias("is_first")), "post_id", "left"
    ).fillna(False)


def _split_cluster(means: np.ndarray, split_id: int) -> np.ndarray:
    """Bisect a cluster through its mean, replacing whichever other centroid is closest to a neighbour."""
    distances = (
        means[:, -1:]
        + means[:, -1]
        - 2 * means[:, :-1] @ means[:, :-1].T
        + np.diag(np.full(len(means), np.inf))
    )
    other_ids = np.delete(np.arange(len(means)), split_id)
    replaced_id = other_ids[
        distances[np.ix_(other_ids, other_ids)].round(DECIMALS).min(axis=1).argmin()
    ]
    mean = means[split_id, :-1]
    perturbation = (
        0.01 * mean * np.random.default_rng(replaced_id).standard_normal(len(mean))
    )
    centroids = means.copy()
    for cluster_id, centroid in (
        (split_id, mean + perturbation),
        (replaced_id, mean - perturbation),
    ):
        centroids[cluster_id] = np.append(centroid, centroid @ centroid)
    return centroids


def _non_empty_mask(centroids: np.ndarray) -> np.ndarray:
    return centroids[:, -1] > 0


def _compute_squared_distances(block: SparseBlock, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances with one row per centroid. Distances to empty clusters are infinite."""
    offsets = np.where(_non_empty_mask(centroids), 1 + centroids[:, -1], np.inf)
    return offsets[:, None] - 2 * np.stack(
        [block.dot(centroid) for centroid in centroids]
    )


def _assign_clusters(block: SparseBlock, centroids: np.ndarray) -> np.ndarray:
    if not _non_empty_mask(centroids).any():
        return block.fields["start"]
    return _compute_squared_distances(block, centroids).round(DECIMALS).argmin(axis=0)


def _update_centroids(
    matrix: SparseMatrix, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run one Lloyd step and return the cluster means, distinct vector counts and fraction of rows reassigned."""
    k, width = centroids.shape

    def accumulate_cluster_stats(
        block: SparseBlock, centroid_sets: np.ndarray, totals: np.ndarray
    ) -> None:
        """Accumulate each cluster's vector sum, size, distinct vector count and newly assigned row count."""
        assignments, prev_assignments = (
            _assign_clusters(block, centroid_set) for centroid_set in centroid_sets
        )
        np.add.at(
            totals.ravel(),
            assignments[block.row] * (width + 2) + block.column,
            block.value,
        )
        totals[:, -3] += np.bincount(assignments, minlength=k)
        totals[:, -2] += np.bincount(assignments[block.fields["is_first"]], minlength=k)
        totals[:, -1] += np.bincount(
            assignments[assignments != prev_assignments], minlength=k
        )

    totals = matrix.total(
        accumulate_cluster_stats, np.stack([centroids, prev_centroids]), (k, width + 2)
    )
    sizes, distinct_counts, reassigned_counts = totals[:, -3:].T
    means = totals[:, :-2] / np.maximum(sizes, 1)[:, None]
    means[:, -1] = np.einsum("ij,ij->i", means[:, :-1], means[:, :-1])
    return means, distinct_counts, reassigned_counts.sum() / sizes.sum()


def _reseed_empty_clusters(matrix: SparseMatrix, centroids: np.ndarray) -> np.ndarray:
    """Reseed empty clusters with the vectors farthest from any centroid. Return the same array if none is reseeded."""

    def find_farthest_vector(
        block: SparseBlock, current_centroids: np.ndarray
    ) -> tuple:
        min_distances = (
            _compute_squared_distances(block, current_centroids)
            .min(axis=0)
            .round(DECIMALS)
        )
        row = np.lexsort((block.fields["post_id"], min_distances))[-1]
        row_mask = block.row == row
        return (
            min_distances[row],
            block.fields["post_id"][row],
            block.column[row_mask],
            block.value[row_mask],
        )

    for cluster_id in np.flatnonzero(~_non_empty_mask(centroids)):
        distance, _, columns, values = matrix.highest(find_farthest_vector, centroids)
        if distance <= 0:
            break
        centroids = centroids.copy()
        centroids[cluster_id, columns], centroids[cluster_id, -1] = values, 1.0
    return centroids


def _build_assignment_columns(
    block: SparseBlock, fitted: tuple[np.ndarray, np.ndarray]
) -> dict[str, np.ndarray]:
    centroids, means = fitted
    assignments = _assign_clusters(block, centroids)
    contiguous_ids = np.cumsum(_non_empty_mask(means), dtype=np.int32) - 1
    distances = _compute_squared_distances(block, means)[
        assignments, np.arange(block.size)
    ]
    return {
        "post_id": block.fields["post_id"],
        "cluster": contiguous_ids[assignments],
        "distance": np.maximum(distances, 0.0),
    }
