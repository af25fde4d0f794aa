"""Fast approximate statistics based on fixed-size sketches or sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from textmood.functions.sentiment import class_total
from textmood.functions.tokens import terms
from textmood.operators.frames import stack_rows, unnest
from textmood.operators.shares import stack_per_class, count_by_sentiment
from textmood.session import session_settings
from textmood.sources.scratch import materialize

# 2**15 registers give a standard error of 0.6%.
HLL_PRECISION = 15

# By default, Spark falls back to sort-based aggregation at 128 sketches per task. 2048 take 64 MB at most.
_SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"}

MERGE_GROUPS = 256
PERCENTILES = (5, 25, 50, 75, 95)
SAMPLE_FRACTION = 0.1
Z_95 = 1.96


def estimate_distinct_counts(cleaned: DataFrame) -> DataFrame:
    """Estimate distinct ``texts`` and ``terms`` per dataset and overall. Only HyperLogLog sketches are shuffled."""
    # Prepend the raw text to its terms so that both sketches are built in one pass.
    items = concat(array("text"), terms(col("clean_text")))
    sketches = (
        unnest(cleaned, ["dataset"], items, "item")
        .groupBy("dataset", (col("pos") == 0).alias("is_text"))
        .agg(hll_sketch_agg(xxhash64("item"), HLL_PRECISION).alias("sketch"))
    )
    with session_settings(cleaned.sparkSession, _SKETCH_AGG_CONF):
        sketches = materialize(sketches)
    levels = [
        {"level": "dataset", "name": col("dataset")},
        {"level": "all", "name": "all"},
    ]
    overall = cleaned.sparkSession.range(1).select(stack_rows(levels[1:]))

    def estimate_cardinality(condition: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(when(condition, col("sketch"))))

    return (
        sketches.select("is_text", "sketch", stack_rows(levels))
        .unionByName(overall, allowMissingColumns=True)
        .groupBy("level", "name")
        .agg(
            estimate_cardinality(col("is_text")).alias("texts"),
            estimate_cardinality(~col("is_text")).alias("terms"),
        )
    )


def estimate_frequent_lemmas(
    words: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return all lemmas with relative frequency at least ``1 / inverse_support``, and possibly a few just below.

    A frequent-items sketch never undercounts, and at this size overcounts by at most a tenth of the
    threshold, so its top ``2 * inverse_support`` items include all that qualify.
    """
    max_items_tracked = lit(40 * inverse_support)
    # Merge in two stages so that no single task has to read every partition's sketch.
    sketches = words.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        call_function("approx_top_k_accumulate", col("lemma"), max_items_tracked).alias(
            "sketch"
        ),
        count("*").alias("total"),
    )
    # Without a grouping key, Spark would also merge empty partitions, and merging zero sketches fails.
    merged = sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * inverse_support)
    )
    top_lemmas = merged.select(inline(items).alias("lemma", "n"), "total")
    return top_lemmas.filter(col("n") * inverse_support >= col("total"))


def estimate_score_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1000
) -> DataFrame:
    """Estimate polarity and subjectivity percentiles per dataset, with rank error at most ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    measures = ("polarity", "subjectivity")
    agg_exprs = [
        percentile_approx(measure, fractions, accuracy).alias(measure)
        for measure in measures
    ]
    rows = stack_rows(
        {"measure": measure, "percentile": percentile, "value": col(measure)[index]}
        for measure in measures
        for index, percentile in enumerate(percentiles)
    )
    return scored.groupBy("dataset").agg(*agg_exprs).select("dataset", rows)


def sample_records(records: DataFrame, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Sample deterministically by hash of ``(dataset, text)``. The filter runs before deduplication."""
    return records.filter(
        pmod(xxhash64("dataset", "text"), lit(2**32)) < fraction * 2**32
    )


def estimate_class_shares(scored_sample: DataFrame) -> DataFrame:
    """Estimate class shares from a sample, with 95% margins of error in percentage points."""
    counts = count_by_sentiment(scored_sample).filter(class_total() > 0)
    class_counts = counts.select(
        stack_per_class(lambda name: {"n": col(name), "sample_rows": class_total()})
    )
    pct = col("pct")
    sample_size = col("sample_rows")
    shares = class_counts.withColumn("pct", 100 * col("n") / sample_size)
    return shares.withColumn("margin", Z_95 * sqrt(pct * (100 - pct) / sample_size))
