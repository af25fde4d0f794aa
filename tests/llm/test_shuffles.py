"""Tests that shuffles stay correct and balanced under key skew."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from tests.support import to_tuples
from textmood.llm import shuffles
from textmood.llm.shuffles import choose_bucket_count, repeated_postings, salted_join
from textmood.session import session_settings


@pytest.fixture(autouse=True)
def no_help_from_spark(spark):
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") < 100, col("id")).otherwise(0)
    )
    lookup_df = spark.range(50).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )
    joined_df = salted_join(
        skewed_df,
        lookup_df,
        "key",
        skewed_df.groupBy("key").agg(count("*").alias("n")),
        by="id",
        how="left",
    )
    actual = to_tuples(joined_df.select("id", "value", spark_partition_id()))
    assert [row[1] for row in sorted(actual)] == [
        *range(1, 51),
        *[None] * 50,
        *[1] * 29_900,
    ]
    assert max(Counter(row[2] for row in actual).values()) < 30_000 / 4


@pytest.mark.parametrize("fan_out", [4, 4096])
def test_keeps_only_postings_with_duplicate_keys(spark, monkeypatch, fan_out):
    monkeypatch.setattr(shuffles, "MAX_FAN_OUT", fan_out)
    keys = np.concatenate(
        [np.random.default_rng(6).integers(-2000, 2000, 3000), np.full(3000, 7)]
    )

    def build_postings(batch):
        return pa.record_batch({"key": keys[batch["id"].to_numpy()], "id": batch["id"]})

    texts_df = spark.range(len(keys), numPartitions=5).withColumn("text", lit(""))
    postings_df = repeated_postings(
        texts_df, build_postings, {"key": "long", "id": "long"}, len(keys)
    )
    counts = Counter(keys.tolist())
    assert sorted(to_tuples(postings_df)) == sorted(
        (key, i) for i, key in enumerate(keys.tolist()) if counts[key] > 1
    )


def test_bucket_count_avoids_tiny_buckets_with_many_shuffle_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        assert [
            choose_bucket_count(spark, n_postings) for n_postings in (0, 10**6, 10**10)
        ] == [1, 125, 20_000]
