"""L2-regularised logistic regression on TF-IDF vectors.

MLlib's estimator rescales every feature to unit variance internally. On sparse text that makes the
penalty so ill-conditioned that it fails to converge in a thousand iterations. L-BFGS (Liu and
Nocedal, 1989) preconditioned with the diagonal of the Hessian converges in a few dozen passes.

The coefficients, gradient and L-BFGS history stay on the executors, partitioned into slices. A step is
a linear combination of those vectors, with weights computed from their inner products (Chen, Wang and
Zhou, NIPS 2014). Each pass therefore collects only a small matrix to the driver, regardless of the
number of terms and rows.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textmood.operators.vectors import (
    SparseBlock,
    SparseMatrix,
    from_slices,
    map_blocks,
    to_slices,
)
from textmood.sources.scratch import new_scratch_path, scratch_scope

# Fitting stops once the expected decrease in per-row loss is below this. That leaves probabilities
# within roughly 0.001 of their optimum.
TOLERANCE = 1e-6
MAX_ITERATIONS = 300
HISTORY = 20
SUFFICIENT_DECREASE = 1e-4

# Checkpoint interval for the optimiser state. At most this many steps are recomputed if an executor is lost.
STEPS_PER_CHECKPOINT = 15


class _Slice(NamedTuple):
    """L-BFGS state for a range of coordinates. ``curvature`` is the diagonal of the Hessian.

    ``steps`` has a row for each previous step, and ``changes`` has the corresponding gradient differences.
    """

    point: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray
    steps: np.ndarray
    changes: np.ndarray

    def directions(self) -> np.ndarray:
        """Return the basis vectors: the preconditioned gradient and gradient differences, then the previous steps."""
        return np.vstack(
            [self.gradient / self.curvature, self.changes / self.curvature, self.steps]
        )

    def products(self) -> np.ndarray:
        """Return the inner products of the gradient (row 0) and each gradient difference with every basis vector."""
        return np.vstack([self.gradient, self.changes]) @ self.directions().T

    def moved(
        self,
        step_weights: np.ndarray,
        loss: float,
        gradient: np.ndarray,
        curvature: np.ndarray,
    ) -> "_Slice":
        """Return the state after a step, given the loss, gradient and curvature at the new point."""
        step = step_weights @ self.directions()
        steps = np.vstack([self.steps, step])
        grad_diffs = np.vstack([self.changes, gradient - self.gradient])
        return _Slice(
            self.point + step,
            loss,
            gradient,
            curvature,
            steps[-HISTORY:],
            grad_diffs[-HISTORY:],
        )


def fit_logistic(
    vectors_df: DataFrame,
    num_features: int,
    penalty: float = 1.0,
    max_iterations: int = MAX_ITERATIONS,
) -> np.ndarray:
    """Minimise the L2-regularised log loss of ``target`` and return the term weights followed by the bias.

    The L2 term is ``penalty / 2`` times the sum of the squared term weights. Raises ``RuntimeError``
    if the fit has not converged after ``max_iterations``.
    """
    spark = vectors_df.sparkSession
    initial_slices = to_slices(np.zeros(num_features + 1))
    num_slices = len(initial_slices)

    def add_l2_penalty(
        pair: tuple[int, tuple[np.ndarray, np.ndarray]],
    ) -> tuple[int, tuple]:
        slice_index, (coefficients, (loss, gradient, curvature)) = pair
        l2_gradient = penalty * coefficients
        if slice_index == num_slices - 1:
            l2_gradient[-1] = 0.0
        return slice_index, (
            loss[0] + l2_gradient @ coefficients / 2,
            gradient + l2_gradient,
            curvature + penalty,
        )

    with SparseMatrix(vectors_df.select("target", "indices", "weights")) as matrix:

        def objective(coefficients: RDD) -> RDD:
            totals = matrix.sliced_total(
                _accumulate_loss, coefficients, (3, num_features + 1)
            )
            return _join_slices(coefficients, totals).map(
                add_l2_penalty, preservesPartitioning=True
            )

        initial_point = spark.sparkContext.parallelize(initial_slices, 1).partitionBy(
            num_slices
        )
        return minimize(
            spark,
            objective,
            initial_point,
            TOLERANCE * vectors_df.count(),
            max_iterations,
        )


def predict_logistic(vectors_df: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """Return ``(post_id, target, prediction, probability)`` for each feature vector."""

    def predict_block(block: SparseBlock, weights: np.ndarray) -> dict[str, np.ndarray]:
        return {
            **block.fields,
            "probability": _sigmoid(block.dot(weights) + weights[-1]),
        }

    labelled_df = vectors_df.select("post_id", "target", "indices", "weights")
    scored_df = map_blocks(
        labelled_df,
        predict_block,
        coefficients,
        "post_id bigint, target int, probability double",
    )
    prediction = (col("probability") > 0.5).cast("int").alias("prediction")
    return scored_df.select("post_id", "target", prediction, "probability")


def minimize(
    spark: SparkSession,
    objective: Callable[[RDD], RDD],
    start: RDD,
    tolerance: float,
    max_iterations: int,
) -> np.ndarray:
    """Minimise a smooth convex function with L-BFGS until the expected decrease is below ``tolerance``.

    ``objective`` maps the slices of a point, keyed by index, to their ``(loss, gradient, curvature)``.
    The per-slice losses sum to the objective value.
    """
    state = next_state = _join_slices(start, objective(start)).mapValues(
        lambda pair: _init_slice(pair[0], *pair[1])
    )
    with scratch_scope(spark):
        try:
            loss, products = _cache_and_compute_stats(state)
            for iteration in range(1, max_iterations + 1):
                step_weights = -_inverse_hessian_times_gradient(products)
                if -(products[0] @ step_weights) < tolerance:
                    return from_slices(state.mapValues(lambda s: s.point).collect())
                while True:
                    next_state = _apply_step(state, step_weights, objective)
                    next_loss, next_products = _cache_and_compute_stats(next_state)
                    if (
                        not next_loss
                        > loss
                        + SUFFICIENT_DECREASE * (products[0] @ step_weights)
                        + tolerance
                    ):
                        break
                    next_state.unpersist()
                    step_weights = step_weights / 2
                state.unpersist()
                state, loss, products = next_state, next_loss, next_products
                if iteration % STEPS_PER_CHECKPOINT == 0:
                    state = _checkpoint_slices(spark, next_state)
                    next_state.unpersist()
        finally:
            state.unpersist()
            next_state.unpersist()
    raise RuntimeError(f"no convergence within {max_iterations} iterations")


def _init_slice(
    point: np.ndarray, loss: float, gradient: np.ndarray, curvature: np.ndarray
) -> _Slice:
    empty_history = np.empty((0, len(point)))
    return _Slice(point, loss, gradient, curvature, empty_history, empty_history)


def _join_slices(left: RDD, right: RDD) -> RDD:
    """Join slices on their index. The RDDs are co-partitioned, so no shuffle is needed."""
    return left.join(right, left.getNumPartitions())


def _apply_step(
    slices: RDD, step_weights: np.ndarray, objective: Callable[[RDD], RDD]
) -> RDD:
    evaluations = objective(
        slices.mapValues(lambda s: s.point + step_weights @ s.directions())
    )
    return _join_slices(slices, evaluations).mapValues(
        lambda pair: pair[0].moved(step_weights, *pair[1])
    )


def _cache_and_compute_stats(slices: RDD) -> tuple[float, np.ndarray]:
    """Persist the slices and return the loss and inner products summed over all of them."""
    cached_slices = slices.persist(StorageLevel.MEMORY_AND_DISK).values()
    losses, products = zip(
        *cached_slices.map(lambda s: (s.loss, s.products())).collect()
    )
    return sum(losses), sum(products)


def _checkpoint_slices(spark: SparkSession, slices: RDD) -> RDD:
    path = new_scratch_path(spark, "search")
    slices.saveAsPickleFile(path)
    return spark.sparkContext.pickleFile(path, 1).partitionBy(slices.getNumPartitions())


def _inverse_hessian_times_gradient(products: np.ndarray) -> np.ndarray:
    """Run the L-BFGS two-loop recursion on the basis vector weights instead of on the full vectors."""
    num_rows = len(products)
    step_products = products[:, num_rows:]
    history_indices = range(num_rows - 1)
    step_curvatures = np.diagonal(step_products, -1)
    weights, alphas = np.zeros(products.shape[1]), []
    weights[0] = 1.0
    for i in reversed(history_indices):
        alphas.append(weights[:num_rows] @ step_products[:, i] / step_curvatures[i])
        weights[i + 1] -= alphas[-1]
    if history_indices:
        weights *= step_curvatures[-1] / products[-1, num_rows - 1]
    for i in history_indices:
        weights[num_rows + i] += (
            alphas.pop() - products[i + 1] @ weights / step_curvatures[i]
        )
    return weights


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margin))


def _accumulate_loss(
    block: SparseBlock, coefficients: np.ndarray, totals: np.ndarray
) -> None:
    loss, gradient, curvature = totals
    target = block.fields["target"]
    margin = block.dot(coefficients) + coefficients[-1]
    probability = _sigmoid(margin)
    error = probability - target
    variance = probability * (1 - probability)
    loss[0] += np.sum(np.logaddexp(0.0, margin) - target * margin)
    np.add.at(gradient, block.column, block.value * error[block.row])
    np.add.at(curvature, block.column, block.value**2 * variance[block.row])
    gradient[-1] += error.sum()
    curvature[-1] += variance.sum()
