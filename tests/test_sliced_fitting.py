"""Tests that fitting on sparse vectors keeps vocabulary-sized arrays on the executors."""

import pickle

import numpy as np
import pytest
from pyspark import RDD

from tests import brute_force
from tests.support import create_df
from textmood.operators import logistic, vectors
from textmood.operators.logistic import fit_logistic
from textmood.operators.vectors import SparseMatrix

SCHEMA = "target int, indices array<int>, weights array<double>"


@pytest.fixture
def collected(monkeypatch):
    """Record the serialized size in bytes of each ``RDD.collect`` result."""
    sizes, original_collect = [], RDD.collect

    def collect_spy(rdd):
        result = original_collect(rdd)
        sizes.append(len(pickle.dumps(result)))
        return result

    monkeypatch.setattr(RDD, "collect", collect_spy)
    return sizes


def random_rows(num_rows, num_features, num_terms):
    rng = np.random.default_rng(2)
    indices_per_row = [
        sorted(rng.choice(num_features, num_terms, replace=False).tolist())
        for _ in range(num_rows)
    ]
    return [
        (int(i % 3 == 0), indices, [num_terms**-0.5] * num_terms)
        for i, indices in enumerate(indices_per_row)
    ]


def test_fit_collects_little_more_than_coefficients_to_driver(spark, collected):
    coefficients = fit_logistic(
        create_df(spark, random_rows(400, 40_000, 200), SCHEMA).repartition(4), 40_000
    )
    assert coefficients.nbytes < sum(collected) < 1.5 * coefficients.nbytes


def test_total_is_collected_once_regardless_of_partition_count(spark, collected):
    def add_weights(block, factors, totals):
        np.add.at(totals, block.column, block.value * factors[block.column])

    with SparseMatrix(
        create_df(spark, random_rows(60, 2500, 2500), SCHEMA).repartition(6)
    ) as matrix:
        total = matrix.total(add_weights, np.arange(2500.0), (2500,))
    assert total == pytest.approx(np.arange(2500) * 60 / 50)
    assert sum(collected) < 2 * total.nbytes


def test_fit_converges_with_multiple_slices_tree_levels_and_checkpoints(
    spark, monkeypatch
):
    monkeypatch.setattr(vectors, "SLICE_COLUMNS", 20)
    monkeypatch.setattr(vectors, "FAN_IN", 2)
    monkeypatch.setattr(logistic, "HISTORY", 3)
    monkeypatch.setattr(logistic, "STEPS_PER_CHECKPOINT", 2)
    rows = random_rows(200, 40, 6)
    dense = np.zeros((200, 40))
    for vector, (_, indices, weights) in zip(dense, rows):
        vector[indices] = weights
    *weights, bias = fit_logistic(create_df(spark, rows, SCHEMA).repartition(7), 40)
    expected = brute_force.logistic_probabilities(
        dense, [row[0] for row in rows], dense
    )
    assert 1 / (1 + np.exp(-dense @ weights - bias)) == pytest.approx(
        expected, abs=0.005
    )
