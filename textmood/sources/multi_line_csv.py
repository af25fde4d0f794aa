"""Parallel reader for CSV with quoted line breaks, which Spark's built-in reader limits to one task per file.

A line break ends a record only outside quotes, and the quote state depends on all preceding input. However, each
line's end state can be computed for both start states, outside and inside quotes. Composing these transitions, first
over the lines of each input split and then over the splits of each file, gives the start state of every split
(Ge et al., SIGMOD 2019). Only records that span a split boundary need a shuffle to be reassembled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from textmood.operators.frames import with_struct_fields
from textmood.sources.scratch import materialize

_SPLIT_KEY = ["file", "split"]
_QUOTE_TRANSITIONS_SCHEMA = (
    "file long, split long, from_outside boolean, from_inside boolean"
)
_START_STATES_SCHEMA = "file long, split long, starts_inside boolean"
_FRAGMENTS_SCHEMA = "file long, split long, piece long, stays_open boolean, text string"

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Dialect:
    """CSV format options. The default ``line_end`` handles both LF and CRLF.

    A quote opens a quoted field only at the start of the field. All quantifiers are possessive for linear-time matching.
    """

    separator: str = ","
    escape: str = '"'
    line_end: str = "\n"

    def __post_init__(self) -> None:
        if not self.separator or not self.line_end or len(self.escape) != 1:
            raise ValueError(
                "CSV needs a separator, a line end and one escape character"
            )

    def ends_in_quotes(self, line: Column) -> Column:
        """Return whether the first line of a record ends inside a quoted field."""
        return line.rlike(
            rf'(?s)\A(?:{self._field}{_escape_regex(self.separator)})*+"{self._quoted_text}\z'
        )

    def values(self, record: Column) -> Column:
        """Parse a record into values. Empty fields are null; fields with text after the closing quote stay quoted."""
        escape = _escape_regex(self.escape)

        def parse_field(field: Column) -> Column:
            inner = get(
                regexp_extract_all(field, lit(rf'(?s)\A"({self._quoted_text})"?\z'), 1),
                0,
            )
            unescaped = coalesce(
                regexp_replace(inner, f'{escape}(["{escape}])', "$1"), field
            )
            stripped = replace(field, lit('"'))
            is_simple_quoted = field.endswith('"') & (
                octet_length(field) == octet_length(stripped) + 2
            )
            if self.escape != '"':
                is_simple_quoted &= ~field.contains(self.escape)
            unquoted = (
                when(~field.startswith('"'), field)
                .when(is_simple_quoted, stripped)
                .otherwise(unescaped)
            )
            return when(~field.isin("", '"', '""'), unquoted)

        pattern = f"(?s){_escape_regex(self.separator)}({self._field})"
        return transform(
            regexp_extract_all(concat(lit(self.separator), record), lit(pattern), 1),
            parse_field,
        )

    @property
    def _quoted_text(self) -> str:
        escape = _escape_regex(self.escape)
        return (
            '(?:[^"]++|"")*+'
            if self.escape == '"'
            else f'(?:[^"{escape}]++|{escape}.?)*+'
        )

    @property
    def _field(self) -> str:
        return f'(?:"{self._quoted_text})?+(?:(?!{_escape_regex(self.separator)}).)*+'


def read_multi_line_csv(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read UTF-8 CSV files that share the same header, with all columns as strings.

    Values preserve every code point, including line breaks. Empty lines outside quotes are skipped, missing
    fields are null and extra fields are dropped. An unterminated quoted field extends to the end of its file.
    """
    options = {
        "sep": dialect.separator,
        "escape": dialect.escape,
        "header": True,
        "multiLine": True,
    }
    if "\n" not in dialect.line_end:
        options["lineSep"] = dialect.line_end
    header = spark.read.csv(path, **options)
    if not header.columns:
        return header
    records = _records(_read_lines(spark, path, dialect), dialect.line_end)
    values = dialect.values(regexp_replace("text", r"\r\z", ""))
    parsed = with_struct_fields(records, struct(values.alias("values")))
    return parsed.select(
        *[get("values", index).alias(name) for index, name in enumerate(header.columns)]
    )


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def _read_lines(spark: SparkSession, path: str, dialect: Dialect) -> DataFrame:
    """Read lines and flag whether each ends inside quotes, for both possible start states."""
    text = col("value")
    has_quote = text.contains('"')
    return spark.read.text(path, lineSep=dialect.line_end).select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        text.alias("text"),
        (has_quote & dialect.ends_in_quotes(text)).alias("from_outside"),
        (~has_quote | dialect.ends_in_quotes(concat(lit('"'), text))).alias(
            "from_inside"
        ),
    )


def _records(lines: DataFrame, line_end: str) -> DataFrame:
    """Assemble lines into records and return their ``text``, excluding each file's header."""
    transitions = lines.drop("text").mapInArrow(
        _compute_split_transitions, _QUOTE_TRANSITIONS_SCHEMA
    )
    start_states = materialize(
        transitions.groupBy("file").applyInArrow(
            _resolve_split_start_states, _START_STATES_SCHEMA
        )
    )
    # A broadcast join preserves line order, and one small row per split is less than Spark's own split metadata.
    joined = lines.withColumn("text", make_valid_utf8("text")).join(
        broadcast(start_states), _SPLIT_KEY
    )
    fragments = materialize(
        joined.mapInArrow(
            partial(_build_record_fragments, line_end=line_end), _FRAGMENTS_SCHEMA
        )
    )
    fragments = fragments.withColumn(
        "is_header", (col("split") == 0) & (col("piece") == 1)
    )

    spans_splits = (col("piece") == 0) | col("stays_open")
    ordered_texts = sort_array(collect_list(struct("split", "text")))["text"]
    reassembled = (
        fragments.filter(spans_splits)
        .withColumn(
            "record",
            count_if(col("piece") > 0).over(
                Window.partitionBy("file").orderBy("split", "piece")
            ),
        )
        .groupBy("file", "record")
        .agg(
            array_join(ordered_texts, line_end).alias("text"),
            bool_or("is_header").alias("is_header"),
        )
    )
    complete = fragments.filter(~spans_splits).select("text", "is_header")
    return (
        complete.unionByName(reassembled.select(*complete.columns))
        .filter("NOT is_header")
        .select("text")
    )


def _group_by_split(batches: _Batches) -> Iterator[tuple[tuple[int, int], _Batches]]:
    """Group a task's batches of lines by input split."""

    def slice_batches() -> _Batches:
        for batch in filter(len, batches):
            boundaries = (
                np.flatnonzero(np.diff(batch["file"]) | np.diff(batch["split"])) + 1
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *boundaries, len(batch)])
            )

    return groupby(
        slice_batches(),
        lambda chunk: (chunk["file"][0].as_py(), chunk["split"][0].as_py()),
    )


def _scan_quote_states(
    transitions: pa.RecordBatch | pa.Table, initial_state: bool
) -> np.ndarray:
    """Return the quote state (true inside quotes) before each transition and after the last.

    A transition preserves, toggles or resets the state, so only the toggles since the last reset matter.
    """
    outside, inside = (
        np.append(initial_state, transitions[name])
        for name in ("from_outside", "from_inside")
    )
    toggles = np.cumsum(outside & ~inside)
    last_reset = np.maximum.accumulate(
        np.where(outside == inside, np.arange(len(outside)), 0)
    )
    return (outside[last_reset] + toggles - toggles[last_reset]) % 2 == 1


def _compute_split_transitions(batches: _Batches) -> _Batches:
    for (file, split), split_batches in _group_by_split(batches):
        end_states = {"from_outside": False, "from_inside": True}
        for lines in split_batches:
            end_states = {
                name: bool(_scan_quote_states(lines, state)[-1])
                for name, state in end_states.items()
            }
        yield pa.RecordBatch.from_pylist([{"file": file, "split": split, **end_states}])


def _resolve_split_start_states(verdicts: pa.Table) -> pa.Table:
    ordered = verdicts.sort_by("split")
    return ordered.select(_SPLIT_KEY).append_column(
        "starts_inside", pa.array(_scan_quote_states(ordered, False)[:-1])
    )


def _build_record_fragments(batches: _Batches, line_end: str) -> _Batches:
    """Yield each split's record fragments, numbered from 1. Fragment 0 continues a record from an earlier split."""

    def build_batch(
        split: tuple[int, int],
        start_index: int,
        texts: pa.Array,
        ends: np.ndarray,
        in_quotes: bool,
    ) -> pa.RecordBatch:
        records = pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), texts),
            line_end,
        )
        key_columns = {
            name: np.full(len(ends), value) for name, value in zip(_SPLIT_KEY, split)
        }
        indices = start_index + np.arange(len(ends))
        stays_open = np.full(len(ends), in_quotes)
        return pa.record_batch(
            {**key_columns, "piece": indices, "stays_open": stays_open, "text": records}
        )

    for split, split_batches in _group_by_split(batches):
        pending = pa.array([], pa.string())
        for batch_index, lines in enumerate(split_batches):
            if batch_index == 0:
                in_quotes = lines["starts_inside"][0].as_py()
                fragment_index = int(not in_quotes)
            states = _scan_quote_states(lines, in_quotes)
            keep_mask = states[:-1] | ~np.asarray(
                pc.is_in(lines["text"], pa.array(["", "\r"]))
            )
            texts = pa.concat_arrays([pending, lines["text"].filter(keep_mask)])
            ends = np.flatnonzero(~states[1:][keep_mask]) + len(pending) + 1
            yield build_batch(split, fragment_index, texts, ends, False)
            in_quotes, fragment_index, pending = (
                states[-1],
                fragment_index + len(ends),
                texts[ends.max(initial=0) :],
            )
        if len(pending):
            yield build_batch(
                split, fragment_index, pending, np.array([len(pending)]), True
            )
