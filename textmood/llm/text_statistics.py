"""Text quality features (counts and ratios) and threshold rules over them."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, greatest, lit, xxhash64

from textmood.llm.batches import chunked_udf, value_lengths, concat_ranges, struct_array
from textmood.llm.rows import SPACES, text_or_empty
from textmood.llm.words import (
    Words,
    is_digit,
    is_upper,
    splitmix64_mix,
    compute_ngram_hashes,
    starts_character,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5
VARIETY_WINDOW = 100
MAX_EXAMPLES = 20_000

# Maps each ratio to its (numerator, denominator) fields. A ratio with a zero denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
}
COUNT_FIELDS = tuple(dict.fromkeys(count for pair in RATIOS.values() for count in pair))
FEATURES = ("n_words", *RATIOS)


def compute_text_counts(text: Column) -> Column:
    """Compute a struct of ``COUNT_FIELDS`` for a non-null text column.

    ``word_chars`` counts code points in words. ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    those that duplicate an earlier line. ``n_repeat_words`` counts the words in 5-grams that occur more
    than once in the text, including the first occurrence. ``n_distinct_words`` sums the distinct counts
    of 100-word blocks, since otherwise all long texts would look repetitive.
    """
    return chunked_udf(
        _compute_batch_counts, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    )(text)


def feature(counts: Column, name: str) -> Column:
    """Compute one of the ``FEATURES`` from the result of :func:`compute_text_counts`."""
    if name not in RATIOS:
        return counts[name].cast("double")
    numerator, denominator = RATIOS[name]
    return counts[numerator] / greatest(counts[denominator], lit(1))


def _compute_batch_counts(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    data = words.data
    salts = splitmix64_mix(np.arange(len(texts)))

    row, first = words.windows(REPEAT_WINDOW)
    ngram_hashes = pd.Series(
        compute_ngram_hashes(words.hashes, REPEAT_WINDOW)[first] + salts[row]
    )
    repeat_starts = first[ngram_hashes.duplicated(keep=False).to_numpy()]
    block_idx = (
        concat_ranges(np.zeros_like(words.counts), words.counts).astype(np.uint64)
        // VARIETY_WINDOW
    )
    is_duplicate_word = (
        pd.Series(words.hashes + np.repeat(salts, words.counts) + block_idx)
        .duplicated()
        .to_numpy()
    )

    split = pc.split_pattern(texts, "\n")
    lines = pd.DataFrame(
        {
            "row": pc.list_parent_indices(split),
            "line": split.flatten().dictionary_encode().indices,
        }
    )
    lines = lines[value_lengths(pc.ascii_ltrim(split.flatten(), SPACES)) > 0]

    def count_chars(chars: str) -> np.ndarray:
        return words.count_bytes(
            np.logical_or.reduce([data == byte for byte in chars.encode()])
        )

    counts = {
        "n_words": words.counts,
        "word_chars": np.diff(words.offsets)
        - words.count_bytes(~(words.in_word & starts_character(data))),
        "n_symbols": count_chars(SYMBOLS),
        "n_stops": count_chars("."),
        "n_exclamations": count_chars("!"),
        "n_upper": words.count_bytes(is_upper(data)),
        "n_digits": words.count_bytes(is_digit(data)),
        "n_lines": np.bincount(lines["row"], minlength=len(texts)),
        "n_dup_lines": np.bincount(
            lines["row"][lines.duplicated()], minlength=len(texts)
        ),
        "n_repeat_words": words.count_words(
            words.covered(repeat_starts, repeat_starts + REPEAT_WINDOW)
        ),
        "n_distinct_words": words.counts - words.count_words(is_duplicate_word),
    }
    return struct_array(**{name: counts[name] for name in COUNT_FIELDS})


@dataclass(frozen=True, order=True)
class ThresholdCondition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on values of its feature."""
        return values > self.threshold if self.above else values <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. An empty rule matches every text."""

    conditions: tuple[ThresholdCondition, ...] = ()

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions)) or "always"

    def extended(self, condition: ThresholdCondition) -> "Rule":
        """Return a copy of this rule with ``condition`` appended."""
        return Rule((*self.conditions, condition))

    def simplified(self) -> "Rule":
        """Keep only the last upper and lower bound for each feature, assuming later bounds are tighter."""
        return Rule(
            tuple(
                {(cond.feature, cond.above): cond for cond in self.conditions}.values()
            )
        )

    def covers(self, features: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows in a ``FEATURES`` matrix that satisfy the rule."""
        masks = (
            cond.holds(features[:, FEATURES.index(cond.feature)])
            for cond in self.conditions
        )
        return reduce(and_, masks, np.ones(len(features), bool))

    def column(self, counts: Column) -> Column:
        """Build a Spark predicate for this rule over the result of :func:`compute_text_counts`."""
        return reduce(
            and_,
            (cond.holds(feature(counts, cond.feature)) for cond in self.conditions),
            lit(True),
        )


def find_candidate_splits(
    values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the midpoints between adjacent distinct values, and the sum of the ``weights`` rows below each."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    midpoints = (sorted_values[:-1] + sorted_values[1:]) / 2
    split_idx = np.flatnonzero(midpoints < sorted_values[1:])
    return midpoints[split_idx], np.cumsum(weights[order], axis=0)[split_idx]


def collect_labelled_features(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the ``FEATURES`` matrix and boolean labels (True for good) of up to ``max_examples`` documents.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Other values, and documents with
    conflicting labels, are ignored. The sample and its order depend only on the ids, not on the partitioning.
    """
    sample_order = [xxhash64("doc_id"), "doc_id"]
    mean_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    valid_labels = mean_labels.where(col("quality").isin(0, 1)).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = broadcast(valid_labels.orderBy(*sample_order).limit(max_examples))
    doc_counts = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .withColumn("counts", compute_text_counts(text_or_empty()))
    )
    examples = doc_counts.groupBy("doc_id", "quality").agg(
        F.max("counts").alias("counts")
    )
    columns = [feature(col("counts"), name).alias(name) for name in FEATURES]
    table = (
        examples.select(xxhash64("doc_id").alias("draw"), "quality", *columns)
        .toArrow()
        .sort_by("draw")
    )
    return (
        np.column_stack([table[name].to_numpy() for name in FEATURES]),
        table["quality"].to_numpy() == 1,
    )
