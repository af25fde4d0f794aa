"""Finding benchmark items in training documents.

Every document is cut into overlapping passages, and each passage is a query against a BM25 index of
the items. All items that score above their threshold are retrieved, and then checked word by word for
how much of their question and answer the document holds. The index is broadcast, so nothing is shuffled.
"""

import math
from functools import cache, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    sort_array,
    substr,
    xxhash64,
)

from textmood.llm.batches import chunked_udf, ranges, share
from textmood.llm.rows import boxed, text_of, unboxed, with_findings
from textmood.llm.shuffles import store
from textmood.llm.wand import NO_TERM, BlockMaxIndex
from textmood.llm.words import Words, sequence_hashes

# The usual BM25 constants: how fast repeats of a term saturate, and how much an item's length counts.
K1, B = 1.2, 0.75

MAX_INDEX_BYTES = 8 * 2**20
MATCH_WORDS = 5

_PASSAGE_STRIDE = 20
_LEAKS = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"
_LEAK = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


def split_items(benchmark: DataFrame) -> DataFrame:
    """``(item_id, question, answer)`` for items that have just a ``text``: the last sentence is the answer.

    An item of a single sentence is all question.
    """
    text = text_of()
    question = coalesce(
        nullif(regexp_extract(text, r"(?s)^(.*[.?!])\s+\S", 1), lit("")), text
    )
    answer = substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, min_words: int = 13, min_overlap: float = 0.5
) -> DataFrame:
    """Add ``contaminated`` and ``leaks``: per leaked item, its id, BM25 score and the overlap of both parts.

    ``items`` has ``item_id``, ``question`` and ``answer``. Case and punctuation are ignored. A word of an
    item is matched if it lies in a run of ``MATCH_WORDS`` words that the document also has. An item has
    leaked if ``min_words`` of its words are matched, or all if it has fewer, and they make up at least
    ``min_overlap`` of its question or of its answer. The overlap of a part without words is null.

    An item's retrieval threshold is the score of its least telling run of ``min_words`` words, so no
    document that quotes so many words in a row is missed. Null and empty texts are clean, items without
    words never leak, and repeated items count once. Items beyond ``MAX_INDEX_BYTES`` in all are dealt
    into several indexes, each with its own word statistics and its own pass over the documents.
    """
    return unboxed(
        _searched(docs, items, min_words, min_overlap),
        contaminated=F.size("leaks") > 0,
        leaks=col("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, min_words: int = 13, min_overlap: float = 0.5
) -> DataFrame:
    """The rows in which :func:`find_leaks` finds nothing, with their own columns only."""
    return unboxed(
        _searched(docs, items, min_words, min_overlap).where(F.size("leaks") == 0)
    )


def _searched(
    docs: DataFrame, items: DataFrame, min_words: int, min_overlap: float
) -> DataFrame:
    parts = [text_of(name).alias(name) for name in ("question", "answer")]
    items = items.select(col("item_id").cast("long"), *parts).distinct()
    rows = boxed(docs)
    shares = _shares_that_fit(items)

    def leaks_of(some_items: DataFrame) -> Column:
        index = share(
            docs.sparkSession,
            ItemIndex(some_items.toArrow().sort_by("item_id"), min_words, min_overlap),
        )
        return chunked_udf(lambda texts: index.value.leaks(texts), _LEAKS)(
            text_of("row.text")
        )

    if len(shares) == 1:
        return rows.withColumn("leaks", leaks_of(items))
    found = [
        store(rows.select("doc_id", "version", explode(leaks_of(own)).alias("leak")))
        for own in shares
    ]
    leaks = sort_array(collect_set("leak")).alias("leaks")
    gathered = (
        reduce(DataFrame.unionByName, found).groupBy("doc_id", "version").agg(leaks)
    )
    return with_findings(rows, gathered).withColumn("leaks", coalesce("leaks", array()))


def _shares_that_fit(items: DataFrame) -> list[DataFrame]:
    """The items, dealt by hash into shares that are each measured to fit an index."""
    size, count = octet_length("question") + octet_length("answer") + 8, 1
    while True:
        number = pmod(xxhash64(*items.columns), lit(count))
        sizes = items.groupBy(number).agg(
            F.sum(size).alias("share"), F.max(size).alias("item")
        )
        largest_share, largest_item = (
            sizes.agg(F.max("share"), F.max("item")).fillna(0).first()
        )
        if largest_item > MAX_INDEX_BYTES:
            raise ValueError(
                f"an item takes {largest_item} bytes, and an index holds at most {MAX_INDEX_BYTES}"
            )
        if largest_share <= MAX_INDEX_BYTES:
            return [items.where(number == at) for at in range(count)]
        count = math.ceil(count * largest_share / MAX_INDEX_BYTES)


class ItemIndex:
    """The benchmark items, ready to be searched for.

    Weights are stored as shares of their item's threshold, so that a single threshold of 1 serves all.
    """

    def __init__(self, items: pa.Table, min_words: int, min_overlap: float) -> None:
        self._min_words = min_words
        self._min_overlap = min_overlap
        self._item_ids = items["item_id"].to_pylist()
        questions = items["question"].combine_chunks()
        words = Words.terms_of(
            pc.binary_join_element_wise(
                questions, items["answer"].combine_chunks(), " "
            )
        )
        self._hashes = words.hashes
        self._first = words.first
        self._question_words = Words.terms_of(questions).counts

        term, vocabulary = pd.factorize(words.hashes)
        self._vocabulary = pd.Index(vocabulary)
        item = np.repeat(np.arange(len(items)), words.counts)
        pairs, posting, repeats = np.unique(
            term * len(items) + item, return_inverse=True, return_counts=True
        )
        term, item = np.divmod(pairs, max(len(items), 1))
        holders = np.bincount(term)[term]
        relative_length = words.counts[item] * len(items) / max(len(words.hashes), 1)
        saturated = repeats * (K1 + 1) / (repeats + K1 * (1 - B + B * relative_length))
        weights = np.log1p((len(items) - holders + 0.5) / (holders + 0.5)) * saturated

        self._thresholds = np.array(
            [self._weakest_run(posting[a:b], weights) for a, b in pairwise(words.first)]
        )
        # With the items that are easiest to reach in front, the bounds on what lies ahead fall quickly.
        self._by_threshold = np.argsort(self._thresholds, kind="stable")
        self._index = BlockMaxIndex(
            term + 1,
            np.argsort(self._by_threshold)[item],
            weights / self._thresholds[item],
        )

    def _weakest_run(self, postings: np.ndarray, weights: np.ndarray) -> float:
        runs = np.sort(
            sliding_window_view(postings, min(self._min_words, len(postings))), axis=1
        )
        return (
            (weights[runs] * (np.diff(runs, axis=1, prepend=-1) > 0)).sum(axis=1).min()
        )

    def retrieve(self, words: Words) -> pd.Series:
        """By text and item, the best BM25 score of a passage, where one reaches the item's threshold."""
        length = _PASSAGE_STRIDE + self._min_words - 1
        counts = np.maximum(words.counts - self._min_words, 0) // _PASSAGE_STRIDE + 1
        text = np.repeat(np.arange(len(counts)), counts)
        first = words.first[text] + _PASSAGE_STRIDE * ranges(
            np.zeros_like(counts), counts
        )
        terms = np.append(
            self._vocabulary.get_indexer(words.hashes) + 1, np.full(length, NO_TERM)
        ).astype(np.int32)
        passages = sliding_window_view(terms, length)[first]
        passages[np.arange(length) >= (words.first[text + 1] - first)[:, None]] = (
            NO_TERM
        )
        passage, place, share_of_threshold = self._index.search(passages, 1 - 1e-9)
        item = self._by_threshold[place]
        return (
            pd.Series(share_of_threshold * self._thresholds[item])
            .groupby([text[passage], item])
            .max()
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """For each text, the retrieved items that pass verification, in id order."""
        words = Words.terms_of(texts)
        leaks = [[] for _ in range(len(texts))]

        @cache
        def runs_of(text: int, length: int) -> pd.Index:
            return pd.Index(
                sequence_hashes(
                    words.hashes[words.first[text] : words.first[text + 1]], length
                )
            ).unique()

        for (text, item), score in self.retrieve(words).items():
            own = self._hashes[self._first[item] : self._first[item + 1]]
            length = min(MATCH_WORDS, self._min_words, len(own))
            is_shared = (
                runs_of(text, length).get_indexer(sequence_hashes(own, length)) >= 0
            )
            matched = np.convolve(is_shared, np.ones(length)) > 0
            overlaps = [
                part.mean() if len(part) else None
                for part in np.split(matched, [self._question_words[item]])
            ]
            enough = matched.sum() >= min(self._min_words, len(own))
            if (
                enough
                and max(overlap or 0 for overlap in overlaps) >= self._min_overlap
            ):
                leaks[text].append((self._item_ids[item], score, *overlaps))
        return pa.array(leaks, pa.list_(_LEAK))
