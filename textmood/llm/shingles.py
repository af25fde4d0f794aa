"""Build word shingle sets and prefilter documents for near-duplicate detection."""

from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, lit, zeroifnull

from textmood.llm.batches import (
    changes,
    chunked_udf,
    list_array,
    lengths_to_offsets,
    struct_array,
)
from textmood.llm.rows import deduplicate_by_id, total_text_bytes, text_or_empty
from textmood.llm.shuffles import repeated_postings, store
from textmood.llm.words import Words, compute_ngram_hashes

Count = TypeVar("Count", int, np.ndarray, Column)

# The prefilter extends each prefix by this fraction of the set size and requires roughly that many matches.
_PREFILTER_FRACTION = Fraction(1, 10)
_BYTES_PER_SHINGLE = 6
_SHINGLE_SUMMARY_SCHEMA = (
    "size long, digest binary, may_link boolean, shingles array<long>"
)


def ceil_fraction(fraction: Fraction, total: Count) -> Count:
    """Return ``ceil(fraction * total)``, using integer arithmetic to avoid rounding errors."""
    scaled = total * fraction.numerator + (fraction.denominator - 1)
    if isinstance(scaled, Column):
        return call_function("div", scaled, lit(fraction.denominator))
    return scaled // fraction.denominator


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``length``-word shingles, ignoring ASCII case.

    A text with fewer than ``length`` words has one shingle, or none if it has no words.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = compute_ngram_hashes(words.hashes, length)
    sets = []
    for start, n_words in zip(words.first.tolist(), words.counts.tolist()):
        if n_words >= length:
            shingles = hashes[start : start + n_words - length + 1]
        else:
            shingles = compute_ngram_hashes(
                words.hashes[start : start + n_words], max(n_words, 1)
            )
        shingles = np.sort(shingles.view(np.int64))
        sets.append(shingles[changes(shingles)])
    return sets


def prefilter_shingle_sets(
    docs: DataFrame, length: int, threshold: Fraction
) -> DataFrame:
    """Return ``(doc_id, size, digest, may_link, shingles)`` per id; ``shingles`` is empty unless ``may_link`` is true.

    Uses prefix filtering: similar sets share many of their smallest hashes, so a document whose smallest
    hashes are mostly unique has no near-duplicate. This rules out most documents in a corpus.
    """
    texts_df = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    extra = min(_PREFILTER_FRACTION, threshold)

    def build_prefix_postings(chunk: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(chunk["text"], length)
        prefixes = [
            shingles[
                : len(shingles)
                - ceil_fraction(threshold, len(shingles))
                + ceil_fraction(extra, len(shingles))
            ]
            for shingles in sets
        ]
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), list(map(len, prefixes)))
        return pa.record_batch({"key": np.concatenate(prefixes), "doc_id": doc_ids})

    estimated_postings = ceil_fraction(
        1 - threshold + extra, total_text_bytes(texts_df) // _BYTES_PER_SHINGLE
    )
    repeated_df = repeated_postings(
        texts_df,
        build_prefix_postings,
        {"key": "long", "doc_id": "long"},
        estimated_postings,
    )
    match_counts_df = store(repeated_df.groupBy("doc_id").count())
    summarize = partial(
        _summarize_shingles, length=length, threshold=threshold, extra=extra
    )
    summary = chunked_udf(summarize, _SHINGLE_SUMMARY_SCHEMA)(
        "text", zeroifnull("count")
    )
    joined_df = deduplicate_by_id(texts_df).join(match_counts_df, "doc_id", "left")
    return store(
        joined_df.select("doc_id", summary.alias("set")).select("doc_id", "set.*")
    )


def _summarize_shingles(
    texts: pa.Array,
    matched: pa.Array,
    length: int,
    threshold: Fraction,
    extra: Fraction,
) -> pa.Array:
    sets = shingle_sets(texts, length)
    sizes = np.array(list(map(len, sets)))
    is_candidate = (sizes > 0) & (
        matched.to_numpy() >= ceil_fraction(extra, ceil_fraction(threshold, sizes))
    )
    return struct_array(
        size=sizes,
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        ),
        may_link=is_candidate,
        shingles=list_array(
            lengths_to_offsets(sizes * is_candidate),
            np.concatenate(sets)[np.repeat(is_candidate, sizes)],
        ),
    )
