"""Group near-duplicates using an exact Jaccard self-join with adaptive prefix filtering (Wang, Li and Feng, 2012).

With shingles sorted by ascending document frequency, two sets that share ``overlap`` shingles must share
at least ``k`` among the first ``size - overlap + k`` of each. A larger ``k`` scans more posting lists but
leaves fewer candidate pairs to verify, so each document uses the ``k`` with the lowest estimated cost.
A pair uses the smaller ``k`` of its two documents. Postings also carry a short bitmap of their set,
which prunes most false positives before full sets are shuffled (Sandes, Teodoro and Melo, 2020).

Identical sets are deduplicated before the join, and large groups are formed without enumerating all their
pairs. In long posting lists, sets that differ only in their unique shingles share one representative. The
remaining sets are first compared with a single leader, after which only pairs that are not yet connected
are considered. No link that could change a connected component is skipped.
"""

import math
from fractions import Fraction
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    bit_count,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode_outer,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from textmood.functions.binding import let
from textmood.llm.components import connected_components
from textmood.llm.rows import deduplicate_by_id
from textmood.llm.shingles import ceil_fraction, prefilter_shingle_sets
from textmood.llm.shuffles import explode_salts, salted_join, salt_count, store
from textmood.operators.frames import create_empty_df, with_struct_fields

MAX_MATCHES = 8
LONG_LIST = 8

# Verifying a pair costs about as much as scanning one posting for every this many shingles.
_SHINGLES_PER_POSTING = 10

_BITMAP_WORDS = 4
_POSTING_COLUMNS = [
    "shingle",
    "doc_id",
    "size",
    "shared",
    "bitmap",
    "checksum",
    "position",
    "matches",
    "n",
]


class SimilarPairs(NamedTuple):
    """All links ``(a, b, jaccard)`` between classes of identical sets, and each document's ``class_id``."""

    links: DataFrame
    members: DataFrame


class _EquivalenceClasses:
    """Documents grouped by identical shingle set, with each class identified by its smallest ``doc_id``."""

    def __init__(self, docs: DataFrame, shingle_size: int, threshold: float) -> None:
        if not 0 < threshold <= 1 or shingle_size < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle has at least one word"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self._screened = prefilter_shingle_sets(docs, shingle_size, self.threshold)
        eligible = self._screened.filter("may_link")
        self._classes = store(
            eligible.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("n")
            )
        )
        self.sets = store(
            eligible.select("doc_id", "size", "shingles").join(
                self._classes, "doc_id", "left_semi"
            )
        )

    def members(self, components: DataFrame) -> DataFrame:
        """Return every document with the ``component_id`` of its class, falling back to the class id."""
        lookup = self._classes.join(components, "doc_id", "left")
        lookup = lookup.select(
            "digest", coalesce("component_id", "doc_id").alias("component_id")
        )
        eligible = self._screened.filter("may_link").select("doc_id", "size", "digest")
        members = salted_join(
            eligible, lookup, "digest", self._classes, by="doc_id"
        ).drop("digest")
        isolated = self._screened.filter("NOT may_link").select(
            "doc_id", "size", col("doc_id").alias("component_id")
        )
        return isolated.unionByName(members).withColumnRenamed("size", "n_shingles")


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per document, labelling each component by its smallest id.

    A document's shingle set contains its distinct n-grams of ``shingle_size`` words, with A-Z lowercased.
    A shorter document forms a single shingle. Two documents are linked if their Jaccard similarity is
    greater than or equal to ``threshold``. Null, empty and blank texts are never linked.

    For duplicate ids, the row whose text sorts last is used. Rows with a null id are dropped, as are
    any extra columns. Shingles are compared by their 64-bit hashes.
    """
    classes = _EquivalenceClasses(docs, shingle_size, threshold)
    return classes.members(
        connected_components(spanning_links(classes.sets, classes.threshold))
    )


def similar_pairs(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Return all similar pairs under the rules of :func:`near_duplicate_groups`, with ``a`` as the smaller set.

    This enumerates every similar pair within each group, so prefer that function if you only need the groups.
    """
    classes = _EquivalenceClasses(docs, shingle_size, threshold)
    postings = _init_posting_lists(
        store(adaptive_prefixes(classes.sets, classes.threshold))
    )
    members = classes.members(
        create_empty_df(docs.sparkSession, "doc_id long, component_id long")
    )
    links = _verify_pairs(
        _candidate_pairs(postings, classes.threshold), classes.sets, classes.threshold
    )
    return SimilarPairs(links, members.withColumnRenamed("component_id", "class_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each group found by :func:`near_duplicate_groups`.

    Rows with a null id cannot be assigned to a group and are always kept.
    """
    groups = near_duplicate_groups(docs, shingle_size, threshold)
    canonical_ids = store(groups.filter("doc_id = component_id").select("doc_id"))
    deduplicated = deduplicate_by_id(docs).join(canonical_ids, "doc_id", "left_semi")
    return docs.filter(col("doc_id").isNull()).unionByName(deduplicated)


def spanning_links(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return verified links ``(a, b)`` that span each connected component of sets ``(doc_id, size, shingles)``."""
    postings = _init_posting_lists(store(adaptive_prefixes(sets, threshold)))
    short_lists = postings.filter(col("n") <= LONG_LIST)
    long_lists = postings.filter(col("n") > LONG_LIST)

    links = create_empty_df(sets.sparkSession, "a long, b long")
    pair_budget = postings.count()
    prev_count = math.inf
    if pair_budget < _count_unresolved_pairs(long_lists):
        links = _equivalent_set_links(long_lists, threshold)
        long_lists = store(
            long_lists.join(links, col("doc_id") == col("b"), "left_anti")
        )
    # Compare against leaders while unresolved pairs outnumber the postings and each iteration at least halves them.
    while (
        pair_budget
        < (unresolved_count := _count_unresolved_pairs(long_lists))
        <= prev_count / 2
    ):
        with_leaders = _with_leaders(long_lists, threshold)
        new_links = _verify_pairs(
            _leader_pairs(with_leaders, threshold), sets, threshold
        )
        if new_links.isEmpty():
            break
        links = links.unionByName(new_links.drop("jaccard"))
        prev_count = unresolved_count
        long_lists = store(_unresolved_lists(with_leaders, connected_components(links)))
    candidates = _candidate_pairs(short_lists.unionByName(long_lists), threshold)
    return links.unionByName(_verify_pairs(candidates, sets, threshold).drop("jaccard"))


def adaptive_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build postings for each set's rarest shingles, with the number of prefix ``matches`` the set requires.

    ``n`` is the number of sets containing the shingle. ``shared`` counts the set's shingles that also occur
    in other sets, and ``bitmap`` and ``checksum`` summarize those shingles. Shingles unique to the set
    occupy the first positions of its prefix but need no postings.
    """
    doc_shingles = sets.select("doc_id", explode("shingles").alias("shingle"))
    doc_freqs = store(
        doc_shingles.groupBy("shingle").agg(count("*").alias("n")).filter("n > 1")
    )
    ranked = (
        salted_join(doc_shingles, doc_freqs, "shingle", doc_freqs, by="doc_id")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("n", "shingle"))).alias("by_rarity"),
            _bitmap(col("shingle")).alias("bitmap"),
            bit_xor("shingle").alias("checksum"),
        )
        .join(sets.select("doc_id", "size"), "doc_id")
        .withColumn("shared", F.size("by_rarity"))
    )
    size = col("size")
    shared = col("shared")
    by_rarity = col("by_rarity")
    min_overlap = ceil_fraction(threshold, size)
    slack = (shared - min_overlap).cast("int")
    max_matches = least(min_overlap, lit(MAX_MATCHES)).cast("int")
    equal_size_slack = greatest(
        shared - _min_overlap(threshold, size, size), lit(0)
    ).cast("int")
    matches = _optimal_match_count(by_rarity, equal_size_slack, max_matches, size)
    prefixes = ranked.filter(slack >= 0).withColumn("matches", matches)
    entries = posexplode_outer(F.slice(by_rarity, 1, slack + col("matches"))).alias(
        "rank", "entry"
    )
    postings = prefixes.select("*", entries).select(
        "*", "entry.*", (size - shared + col("rank")).alias("position")
    )
    return postings.select(*_POSTING_COLUMNS)


def _bitmap(shingle: Column) -> Column:
    """Aggregate shingles into an XOR bitmap. Hamming distance is a lower bound on the number of differing shingles."""
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(shingle, lit(64)).cast("int")
    )
    word_idx = pmod(shiftright(shingle, 6), lit(_BITMAP_WORDS))
    return array(
        *[
            bit_xor(when(word_idx == i, bit_mask).otherwise(0))
            for i in range(_BITMAP_WORDS)
        ]
    )


def _optimal_match_count(
    by_rarity: Column, slack: Column, max_matches: Column, size: Column
) -> Column:
    """Return the match count that minimizes the estimated cost of scanning postings and verifying candidates.

    A candidate needs one posting per match, so postings scanned divided by required matches is an upper bound
    on the candidate count. Near-duplicates have similar sizes, so the estimate assumes equal-sized sets: it scans
    the posting lists of the ``slack`` shingles that the other set may lack, plus one more list per match.
    """

    def count_postings(start: Column | int, length: Column) -> Column:
        return aggregate(
            F.slice(by_rarity, start, length),
            lit(0.0),
            lambda acc, entry: acc + entry["n"] - 1,
        )

    def minimize_cost(base_scan_cost: Column) -> Column:
        def estimate_cost(matches: Column) -> Column:
            scan_cost = base_scan_cost + count_postings(slack + 1, matches)
            cost = scan_cost + scan_cost / matches * size / _SHINGLES_PER_POSTING
            return struct(cost.alias("cost"), matches.alias("matches"))

        return array_min(transform(sequence(lit(1), max_matches), estimate_cost))[
            "matches"
        ]

    return let(count_postings(1, slack), minimize_cost)


def _is_indexed(threshold: Fraction) -> Column:
    """Check whether a posting is in its set's indexing prefix, the shorter prefix probed by larger sets."""
    min_overlap = _min_overlap(threshold, col("size"), col("size"))
    return (col("shared") >= min_overlap) & (
        col("position") < col("size") - min_overlap + col("matches")
    )


def _min_overlap(threshold: Fraction, size: Column, other_size: Column) -> Column:
    """Return the number of shingles that two sets of these sizes must share to reach the threshold."""
    return ceil_fraction(threshold / (1 + threshold), size + other_size)


def _is_candidate_pair(
    a: Column, b: Column, matches: Column | int, threshold: Fraction
) -> Column:
    """Check whether two postings' sets can link, with this shingle among their first ``matches`` common shingles."""
    min_overlap = _min_overlap(threshold, a["size"], b["size"])
    remaining = least(a["size"] - a["position"], b["size"] - b["position"])
    hamming_dist = reduce(
        add,
        [
            bit_count(a["bitmap"][i].bitwiseXOR(b["bitmap"][i]))
            for i in range(_BITMAP_WORDS)
        ],
    )
    max_overlap = least(
        a["shared"], b["shared"], (a["shared"] + b["shared"] - hamming_dist) / 2
    )
    return (remaining + matches > min_overlap) & (max_overlap >= min_overlap)


def _init_posting_lists(postings: DataFrame) -> DataFrame:
    """Initialize posting lists with each set in its own component, before any links are known."""
    return postings.withColumns(
        {"component": col("doc_id"), "in_majority": lit(False), "minority": col("n")}
    )


def _count_unresolved_pairs(postings: DataFrame) -> int:
    return postings.filter("NOT in_majority").agg(F.sum("n")).first()[0] or 0


def _posting_struct() -> Column:
    return struct(
        "doc_id", "size", "shared", "bitmap", "position", "matches", "component"
    )


def _equivalent_set_links(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Link similar sets that have the same size and shared shingles to the one with the smallest id.

    Such sets, typical of templated documents, are equally similar to every other set.
    """
    signature = struct("size", "shared", "bitmap", "checksum").alias("likeness")
    linkable = postings.filter(
        col("shared") >= _min_overlap(threshold, col("size"), col("size"))
    )
    members = linkable.select(col("doc_id").alias("b"), signature).distinct()
    groups = store(
        members.groupBy("likeness")
        .agg(F.min("b").alias("a"), count("*").alias("n"))
        .filter("n > 1")
    )
    return store(
        salted_join(members, groups, "likeness", groups, by="b")
        .filter("a < b")
        .select("a", "b")
    )


def _with_leaders(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each posting list a ``leader`` from outside its largest component.

    The leader has the lowest fraction of rarer shingles, making it the most central in a group of near-duplicates.
    Members with too few shared shingles to link with even the list's smallest set are filtered out.
    """
    sort_key = struct(
        "in_majority", col("position") / col("size"), _posting_struct().alias("posting")
    )
    agg_exprs = [
        F.min(sort_key)["posting"].alias("leader"),
        F.min("size").alias("smallest"),
        count("*").alias("n"),
    ]
    leaders = store(postings.groupBy("shingle").agg(*agg_exprs))
    with_leaders = salted_join(
        postings.drop("n"), leaders, "shingle", leaders, by="doc_id"
    )
    return with_leaders.filter(
        col("shared") >= _min_overlap(threshold, col("size"), col("smallest"))
    )


def _leader_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    leader = col("leader")
    member = _posting_struct()
    candidates = postings.filter(
        (leader["component"] != member["component"])
        & _is_candidate_pair(leader, member, 1, threshold)
    )
    return candidates.select(
        leader["doc_id"].alias("a"), member["doc_id"].alias("b")
    ).distinct()


def _unresolved_lists(postings: DataFrame, components: DataFrame) -> DataFrame:
    """Return posting lists that span multiple components, flagging members of the largest as ``in_majority``."""
    labelled = (
        postings.select(*_POSTING_COLUMNS).drop("n").join(components, "doc_id", "left")
    )
    labelled = labelled.withColumn(
        "component", coalesce("component_id", "doc_id")
    ).drop("component_id")
    component_counts = labelled.groupBy("shingle", "component").count()
    unresolved = store(
        component_counts.groupBy("shingle")
        .agg(
            F.sum("count").alias("n"),
            (F.sum("count") - F.max("count")).alias("minority"),
            max_by("component", "count").alias("majority"),
        )
        .filter("minority > 0")
    )
    joined = salted_join(labelled, unresolved, "shingle", unresolved, by="doc_id")
    return joined.withColumn("in_majority", col("component") == col("majority")).drop(
        "majority"
    )


def _candidate_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return unconnected pairs whose prefix overlap reaches the smaller of their two required match counts.

    Each posting list is joined in two parts: indexed minority postings against all probes, and indexed majority
    postings against minority probes only. Each part is salted into tiles to spread a long list across many tasks.
    """
    n = col("n")
    minority = col("minority")
    majority_part = col("majority_part")
    num_row_salts = salt_count(when(majority_part, n - minority).otherwise(minority))
    num_column_salts = salt_count(when(majority_part, minority).otherwise(n))
    parts_to_probe = when(col("in_majority") | (minority == n), lit([False])).otherwise(
        lit([False, True])
    )
    join_keys = ["shingle", "majority_part", "row", "column"]
    index_side = (
        postings.filter(_is_indexed(threshold))
        .withColumn("majority_part", col("in_majority"))
        .withColumns(
            {
                "row": pmod(F.hash("doc_id"), num_row_salts),
                "column": explode_salts(num_column_salts),
            }
        )
        .select(*join_keys, _posting_struct().alias("a"))
    )
    probe_side = (
        postings.withColumn("majority_part", explode(parts_to_probe))
        .withColumns(
            {
                "row": explode_salts(num_row_salts),
                "column": pmod(F.hash("doc_id"), num_column_salts),
            }
        )
        .select(*join_keys, _posting_struct().alias("b"))
    )
    a, b = col("a"), col("b")
    matches = least(a["matches"], b["matches"])
    smaller_first = struct(a["size"], a["doc_id"]) < struct(b["size"], b["doc_id"])
    return (
        index_side.join(probe_side, join_keys)
        .filter(
            smaller_first
            & (a["component"] != b["component"])
            & _is_candidate_pair(a, b, matches, threshold)
        )
        .groupBy(
            a["doc_id"].alias("a"), b["doc_id"].alias("b"), matches.alias("matches")
        )
        .count()
        .filter("count >= matches")
        .select("a", "b")
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity reaches the threshold, as a materialized DataFrame."""
    joined = pairs = store(pairs)
    if pairs.isEmpty():
        return create_empty_df(sets.sparkSession, "a long, b long, jaccard double")
    degrees = (
        pairs.select(explode(array("a", "b")).alias("doc_id"))
        .groupBy("doc_id")
        .agg(count("*").alias("n"))
    )
    for side, other_side in ("ab", "ba"):
        side_sets = sets.select(
            col("doc_id").alias(side), col("shingles").alias(f"{side}_set")
        )
        joined = salted_join(
            joined,
            side_sets,
            side,
            degrees.withColumnRenamed("doc_id", side),
            by=other_side,
        )
    a_size = F.size("a_set").cast("long")
    b_size = F.size("b_set")
    overlap = col("both")
    with_overlap = with_struct_fields(
        joined, struct(F.size(array_intersect("a_set", "b_set")).alias("both"))
    )
    verified = with_overlap.filter(overlap >= _min_overlap(threshold, a_size, b_size))
    return store(
        verified.select(
            "a", "b", (overlap / (a_size + b_size - overlap)).alias("jaccard")
        )
    )
