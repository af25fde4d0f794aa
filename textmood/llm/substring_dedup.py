"""Substring deduplication: remove passages found in an earlier document, using suffix automata.

The reference text is the corpus itself, sharded by the document section in which duplicated text
first occurs. Streaming every document through the automaton of every shard would take quadratic time,
so each window of words is first routed to the only shard that can contain an earlier copy of it:

1. A window's *anchor* is the minimum hash of its shorter n-grams (its minimizer), so equal windows have
   equal anchors. Windows whose anchor occurs in no other document are not duplicates and are filtered out.
2. The remaining windows are extracted as passages and routed to the shard where their anchor first occurs.
   Windows with a *hot* anchor (the ``crowded`` column) are routed again, each by its own hash.
3. Passages are streamed through their shard's automaton, whose matching statistics give the maximal
   spans to remove. The automata of the hottest shards are broadcast, up to a size limit, to avoid
   shuffling their passages. All other passages are shuffled by shard key.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from textmood.llm.batches import (
    changes,
    chunked_udf,
    value_lengths,
    list_array,
    lengths_to_offsets,
    broadcast_by_value,
    string_array,
    struct_array,
    text_chunks,
)
from textmood.llm.rows import (
    wrap_rows,
    total_text_bytes,
    text_or_empty,
    unwrap_rows,
    join_results,
)
from textmood.llm.shuffles import (
    choose_bucket_count,
    pack_postings,
    sorted_groups,
    store,
    unpack_postings,
)
from textmood.llm.suffix_automaton import SuffixAutomaton
from textmood.llm.words import Words, compute_ngram_hashes

# These two limits bound the size of a task's automaton, regardless of document length or duplicate count.
SHARD_WORDS = 2048
HOT_ANCHOR_THRESHOLD = 32

MAX_BROADCAST_SHARDS = 4096

_POSITION_COLUMNS = ["doc_id", "version", "start"]
_SHARD_KEY = ["owner", "section"]
_ANCHOR_COLUMN_TYPES = {
    "key": "long",
    "lot": "int",
    "owner": "long",
    "section": "int",
    "n": "byte",
    "shared": "boolean",
}
_ROUTE_COLUMN_TYPES = {
    "key": "long",
    "lot": "int",
    "owner": "long",
    "section": "int",
    "crowded": "boolean",
}
_PASSAGE_SCHEMA = "doc_id long, version int, start int, owner long, section int, crowded boolean, text string"
_SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int32(),
        "first": pa.int32(),
        "end": pa.int32(),
    }
)
_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<first: long, end: long>>"
_BYTES_PER_WORD = 6
_PASSAGE_CACHE_SIZE = 1024


class _Passage(NamedTuple):
    doc_id: int
    version: int
    start: int
    owner: int
    section: int
    words: np.ndarray


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor in a chunk of passages."""

    words: Words
    key: np.ndarray
    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray


_Matches = Iterator[tuple[_Passage, list[tuple[int, int]]]]


def drop_repeated_spans(
    docs: DataFrame, window: int = 13, broadcast_bytes: int = 2**19
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Windows are matched against the original input, before any removal. Each removed word's trailing
    whitespace is removed too; all other text is unchanged. Adds ``n_words``, ``n_removed`` and ``spans``,
    the maximal removed runs as word positions ``(first, end)``. ``broadcast_bytes`` limits the reference
    text size of the broadcast automata and does not affect the result.

    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id
    are neither deduplicated nor used as reference text. A null text stays null.
    Words, and windows with hot anchors, are compared by 64-bit hash.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    rows = wrap_rows(docs)
    # A literal 0 would be constant-folded into only one of the passage groups' two consumers, preventing shuffle reuse.
    start = col("version").bitwiseAND(0).alias("start")
    full_texts = rows.filter("doc_id IS NOT NULL").select(
        "doc_id", "version", start, text_or_empty("row.text").alias("text")
    )
    routed = _route_passages(full_texts, window, anchor_words=window // 2 + 1)
    hot_passages = _route_passages(
        routed.filter("crowded").select(*_POSITION_COLUMNS, "text"),
        window,
        anchor_words=window,
    )
    broadcast_shards = broadcast(
        _select_broadcast_shards(hot_passages, broadcast_bytes)
    )
    shuffle_passages = routed.filter("NOT crowded").unionByName(
        hot_passages.join(broadcast_shards, _SHARD_KEY, "left_anti")
    )
    map_side_passages = hot_passages.join(broadcast_shards, _SHARD_KEY, "left_semi")
    spans = _match_at_shards(shuffle_passages, window).unionByName(
        _match_by_broadcast(map_side_passages, window)
    )
    spans_by_doc = store(
        spans.groupBy("doc_id", "version").agg(
            collect_set(struct("first", "end")).alias("found")
        )
    )

    deduplicated = chunked_udf(_remove_spans, _RESULT_SCHEMA)(
        text_or_empty("row.text"), coalesce("found", array())
    )
    return unwrap_rows(
        join_results(rows, spans_by_doc).withColumn("cut", deduplicated),
        text=when(col("row.text").isNotNull(), col("cut.text")),
        **{name: col("cut")[name] for name in ("n_words", "n_removed", "spans")},
    )


def _route_passages(passages: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Extract the sub-passages whose anchors occur in multiple documents and assign each to a shard.

    Passages are hash-partitioned into groups of a few megabytes (the ``lot`` column). Each group emits its
    distinct anchors and receives routes for the shared ones. Both are shuffled as packed arrays, so however
    much text is duplicated, no anchor needs its own row and even the most frequent costs one entry per group.
    """
    estimated_anchors = (
        2 * total_text_bytes(passages) // _BYTES_PER_WORD // (window - anchor_words + 2)
    )
    num_buckets = choose_bucket_count(passages.sparkSession, estimated_anchors)
    groups = passages.withColumn(
        "lot", pmod(xxhash64(*_POSITION_COLUMNS), lit(num_buckets))
    ).repartition("lot")

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _distinct_anchors(lot, window, anchor_words)
            for lot in sorted_groups(batches, "lot")
        )

    def emit_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_anchor_routes(unpack_postings(bucket))
            for bucket in sorted_groups(batches, "bucket")
        )

    def split_passages(lot: pa.Table, packed_routes: pa.Table) -> pa.Table:
        return (
            _split_passages_by_route(
                lot, unpack_postings(packed_routes), window, anchor_words
            )
            if len(packed_routes)
            else pa.table({})
        )

    anchors = pack_postings(
        groups.sortWithinPartitions("lot"),
        emit_anchors,
        _ANCHOR_COLUMN_TYPES,
        "key",
        num_buckets,
    )
    buckets = anchors.repartition("bucket").sortWithinPartitions("bucket")
    routes = pack_postings(
        buckets, emit_routes, _ROUTE_COLUMN_TYPES, "lot", num_buckets
    )
    return store(
        groups.groupBy("lot")
        .cogroup(routes.groupBy("bucket"))
        .applyInArrow(split_passages, _PASSAGE_SCHEMA)
    )


def _anchor_runs(
    passages: pa.RecordBatch, window: int, anchor_words: int
) -> _AnchorRuns:
    words = Words.of(passages["text"])
    row, first_word = words.windows(window)
    min_hashes = compute_ngram_hashes(words.hashes, anchor_words).view(np.int64)
    for _ in range(window - anchor_words):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    keys = min_hashes[first_word]
    position = first_word - words.first[row]
    run_starts = np.flatnonzero(changes(row, keys, position // SHARD_WORDS))
    return _AnchorRuns(
        words,
        keys[run_starts],
        row[run_starts],
        position[run_starts].astype(np.int32),
        np.diff(run_starts, append=len(keys)),
    )


def _distinct_anchors(lot: pa.Table, window: int, anchor_words: int) -> pa.RecordBatch:
    """Return one entry per distinct anchor in a passage group."""
    chunk_anchors = []
    for chunk in text_chunks(lot.to_batches()):
        _, key, row, first, _ = _anchor_runs(chunk, window, anchor_words)
        chunk_anchors.append(
            (
                key,
                chunk["doc_id"].to_numpy()[row],
                (chunk["start"].to_numpy()[row] + first) // SHARD_WORDS,
            )
        )
    key, owner, section = map(np.concatenate, zip(*chunk_anchors))
    _, merged = _merge_anchors(
        key, owner, section, n=np.ones(len(key)), shared=np.zeros(len(key), bool)
    )
    merged["lot"] = np.full(len(merged["key"]), lot["lot"][0].as_py(), np.int32)
    return pa.record_batch(merged).select(list(_ANCHOR_COLUMN_TYPES))


def _build_anchor_routes(anchors: pa.Table) -> pa.RecordBatch:
    """Return the route of each shared anchor, once per passage group that contains it."""
    anchor_idx, merged = _merge_anchors(
        **{
            name: anchors[name].to_numpy()
            for name in _ANCHOR_COLUMN_TYPES
            if name != "lot"
        }
    )
    is_shared = merged["shared"][anchor_idx]
    anchor_idx, lot = anchor_idx[is_shared], anchors["lot"].to_numpy()[is_shared]
    shard = {name: merged[name][anchor_idx] for name in _SHARD_KEY}
    return pa.record_batch(
        {
            "key": merged["key"][anchor_idx],
            "lot": lot,
            **shard,
            "crowded": merged["n"][anchor_idx] > HOT_ANCHOR_THRESHOLD,
        }
    )


def _merge_anchors(
    key: np.ndarray,
    owner: np.ndarray,
    section: np.ndarray,
    n: np.ndarray,
    shared: np.ndarray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Aggregate entries by anchor key, returning each entry's group index and the aggregates.

    Each aggregate holds the anchor's first shard, its count ``n`` (capped at ``HOT_ANCHOR_THRESHOLD + 1``)
    and whether it is ``shared`` by multiple documents. The aggregates do not depend on input order.
    """
    unique_keys, anchor_idx = np.unique(key, return_inverse=True)
    first_owner = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(first_owner, anchor_idx, owner)
    is_first = owner == first_owner[anchor_idx]
    first_section = np.full(len(unique_keys), np.iinfo(np.int32).max, np.int32)
    np.minimum.at(first_section, anchor_idx[is_first], section[is_first])
    return anchor_idx, {
        "key": unique_keys,
        "owner": first_owner,
        "section": first_section,
        "n": np.minimum(np.bincount(anchor_idx, n), HOT_ANCHOR_THRESHOLD + 1).astype(
            np.int8
        ),
        "shared": np.bincount(
            anchor_idx[shared | ~is_first], minlength=len(unique_keys)
        )
        > 0,
    }


def _split_passages_by_route(
    lot: pa.Table, routes: pa.Table, window: int, anchor_words: int
) -> pa.Table:
    """Return one passage for each run of consecutive windows with the same route."""
    passages = []
    for chunk in text_chunks(lot.to_batches()):
        words, key, *run_columns = _anchor_runs(chunk, window, anchor_words)
        route_idx = pc.index_in(key, value_set=routes["key"])
        is_routed, matched_routes = route_idx.is_valid().to_numpy(
            zero_copy_only=False
        ), routes.take(route_idx.drop_null())
        row, first, window_counts = (values[is_routed] for values in run_columns)
        owner, section, is_hot = (
            matched_routes[name].to_numpy() for name in (*_SHARD_KEY, "crowded")
        )
        skipped = first - lengths_to_offsets(window_counts)[:-1]
        first_runs = np.flatnonzero(
            changes(row, skipped, first // SHARD_WORDS, owner, section, is_hot)
        )
        last_runs = np.append(first_runs, len(row))[1:] - 1
        word_offsets = words.first[row[first_runs]]
        byte_starts = words.starts[word_offsets + first[first_runs]].tolist()
        byte_ends = words.ends[
            word_offsets + first[last_runs] + window_counts[last_runs] + window - 2
        ].tolist()
        columns = {
            "doc_id": chunk["doc_id"].take(row[first_runs]),
            "version": chunk["version"].take(row[first_runs]),
            "start": chunk["start"].to_numpy()[row[first_runs]] + first[first_runs],
            "owner": owner[first_runs],
            "section": section[first_runs],
            "crowded": is_hot[first_runs],
            "text": pa.array(
                [
                    words.data[start:end].tobytes()
                    for start, end in zip(byte_starts, byte_ends)
                ],
                pa.string(),
            ),
        }
        passages.append(pa.record_batch(columns))
    return pa.Table.from_batches(passages)


def _select_broadcast_shards(crowded: DataFrame, max_bytes: int) -> DataFrame:
    """Select the shards with the most passages whose combined reference text fits in ``max_bytes``."""
    reference_bytes = F.sum(when(col("doc_id") == col("owner"), octet_length("text")))
    shards = crowded.groupBy(*_SHARD_KEY).agg(
        count("*").alias("passages"), reference_bytes.alias("bytes")
    )
    order = [desc("passages"), *_SHARD_KEY]
    cumulative_bytes = F.sum("bytes").over(Window.orderBy(*order))
    top_shards = (
        shards.filter(col("bytes") <= max_bytes)
        .orderBy(*order)
        .limit(MAX_BROADCAST_SHARDS)
    )
    return store(
        top_shards.withColumn("spent", cumulative_bytes)
        .filter(col("spent") <= max_bytes)
        .select(*_SHARD_KEY)
    )


def _match_by_broadcast(passages: DataFrame, window: int) -> DataFrame:
    """Match passages against broadcast automata to avoid a shuffle.

    Passages must have been routed by full-window hash, so that the shard's owner contains all their windows.
    """
    automata = defaultdict(SuffixAutomaton)
    for reference in _read_passages(
        passages.filter("doc_id = owner").toArrow().to_batches()
    ):
        automata[reference.owner, reference.section].add(reference.words.tolist())
    broadcast_automata = broadcast_by_value(passages.sparkSession, automata)

    def match_partition(candidates: Iterable[_Passage]) -> _Matches:
        @lru_cache(_PASSAGE_CACHE_SIZE)
        def find_matches(
            owner: int, section: int, word_hashes: bytes
        ) -> list[tuple[int, int]]:
            return broadcast_automata.value[owner, section].maximal_matches(
                _hashes_to_symbols(word_hashes), window
            )

        for passage in candidates:
            yield passage, find_matches(
                passage.owner, passage.section, passage.words.tobytes()
            )

    return _find_matching_spans(passages.filter("doc_id > owner"), match_partition)


def _match_at_shards(passages: DataFrame, window: int) -> DataFrame:
    """Repartition passages by shard and match them in id order, adding unseen text to the shard's automaton.

    Matches are cached until the automaton changes, so duplicate passages are scanned only once.
    """

    def match_partition(sorted_passages: Iterable[_Passage]) -> _Matches:
        @lru_cache(_PASSAGE_CACHE_SIZE)
        def find_matches(word_hashes: bytes) -> list[tuple[int, int]]:
            return automaton.maximal_matches(_hashes_to_symbols(word_hashes), window)

        for _, shard_passages in groupby(sorted_passages, attrgetter(*_SHARD_KEY)):
            automaton, pending = SuffixAutomaton(), set()
            for doc_idx, (_, doc_passages) in enumerate(
                groupby(shard_passages, attrgetter("doc_id"))
            ):
                while pending:
                    automaton.add(_hashes_to_symbols(pending.pop()))
                    find_matches.cache_clear()
                for passage in doc_passages:
                    word_hashes = passage.words.tobytes()
                    matches = find_matches(word_hashes) if doc_idx else []
                    if _has_new_window(len(passage.words), matches, window):
                        pending.add(word_hashes)
                    yield passage, matches

    return _find_matching_spans(
        passages.repartition(*_SHARD_KEY).sortWithinPartitions(*_SHARD_KEY, "doc_id"),
        match_partition,
    )


def _hashes_to_symbols(word_hashes: bytes) -> list[int]:
    return np.frombuffer(word_hashes, np.uint64).tolist()


def _has_new_window(length: int, matches: list[tuple[int, int]], window: int) -> bool:
    """Check whether a passage has a window not contained in any of its maximal matches, which may overlap."""
    next_window = 0
    for first, end in matches:
        if first > next_window:
            return True
        next_window = end - window + 1
    return next_window <= length - window


def _read_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[_Passage]:
    for chunk in text_chunks(batches):
        words = Words.of(chunk["text"])
        sequences = (
            words.hashes[first:end] for first, end in pairwise(words.first.tolist())
        )
        yield from map(
            _Passage,
            *[chunk[name].to_pylist() for name in (*_POSITION_COLUMNS, *_SHARD_KEY)],
            sequences,
        )


def _find_matching_spans(
    passages: DataFrame, match: Callable[[Iterable[_Passage]], _Matches]
) -> DataFrame:
    """Apply ``match`` to each partition and return the matches as word positions within their documents."""

    def emit_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = []
        for (doc_id, version, start, *_), matches in match(_read_passages(batches)):
            spans += [
                (doc_id, version, start + first, start + end) for first, end in matches
            ]
            if len(spans) >= 10_000:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(spans, pa.struct(_SPAN_SCHEMA))
                )
                spans = []
        yield pa.RecordBatch.from_struct_array(pa.array(spans, pa.struct(_SPAN_SCHEMA)))

    return passages.mapInArrow(
        emit_spans, "doc_id long, version int, first int, end int"
    )


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    words = Words.of(texts)
    word_offsets = np.repeat(words.first[:-1], value_lengths(found))
    is_removed = words.covered(
        *[word_offsets + field.to_numpy() for field in found.flatten().flatten()]
    )
    removed = np.flatnonzero(is_removed)
    row = np.searchsorted(words.first, removed, side="right") - 1
    run_starts = np.flatnonzero(changes(row, removed - np.arange(len(removed))))
    row, first = row[run_starts], removed[run_starts]
    end = first + np.diff(run_starts, append=len(removed))
    byte_starts = words.starts[first]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[end], words.offsets[row + 1]
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    output_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(row, np.arange(len(texts) + 1))
    return struct_array(
        text=string_array(
            words.offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
            output_bytes,
        ),
        n_words=words.counts,
        n_removed=words.count_words(is_removed),
        spans=list_array(
            span_offsets,
            struct_array(first=first - words.first[row], end=end - words.first[row]),
        ),
    )
