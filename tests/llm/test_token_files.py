"""Tests for patched frame-of-reference (PFOR) encoding and the token files that use it."""

import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_tuples
from textmood.llm import pfor
from textmood.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from textmood.session import session_settings


def test_packed_block_matches_hand_computed_bytes():
    values = np.array([1000, 1001] * 64, np.uint32)
    values[5] = 1000 + 0x0603
    data, offsets = pfor.pack(values)
    header = bytes([0xE8, 3, 0, 0, 1, 1, 2])
    low_bits = b"\xaa" * 16
    exception = bytes([5, 0x01, 0x03])
    assert (data.tobytes(), offsets.tolist()) == (header + low_bits + exception, [0])


@pytest.mark.parametrize("percentile", [1, 50, 90, 100])
def test_round_trips_all_bit_widths_and_arbitrary_ranges(percentile):
    rng = np.random.default_rng(4)
    values = np.concatenate(
        [rng.integers(0, 2**bits, 300, np.uint32) for bits in range(33)]
    )
    values[rng.choice(len(values), 60)] = 2**32 - 1
    for count in (0, 1, 128, 129, len(values)):
        data, offsets = pfor.pack(values[:count], percentile)
        for start, end in [
            (0, count),
            *np.sort(rng.integers(0, count + 1, (10, 2))).tolist(),
        ]:
            assert np.array_equal(
                pfor.unpack_range(data, offsets, start, end), values[start:end]
            )


def test_files_contain_all_rows_in_id_order(spark, codec, library_ids, output):
    rng = random.Random(13)
    rows = [
        (i, random_text(rng, rng.randrange(60))) for i in rng.sample(range(5000), 400)
    ] + edge_case_rows()
    rows.append((6000, "a text that is larger than one segment " * 60_000))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            with_conflicting_columns(spark, rows, "part", "start"),
            output,
            codec,
            end_id=2,
        )

    stream, expected = [], []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*library_ids(text), 2]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert (
        spark.read.parquet(f"{output}/segments").count()
        > spark.read.parquet(f"{output}/parts").count()
        > 1
    )
    assert_same_rows(read_token_files(spark, output), expected)
    for start, end in [(777, 20_001), (len(stream) - 3, len(stream) + 9), (5, 5)]:
        chunks = sorted(to_tuples(read_token_range(spark, output, start, end)))
        assert (
            np.frombuffer(b"".join(ids for _, ids in chunks), "<u4").tolist()
            == stream[start:end]
        )


def test_existing_files_are_not_overwritten(spark, codec, output):
    write_token_files(create_documents_df(spark, [(1, None)]), output, codec, end_id=2)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(create_documents_df(spark, []), output, codec, end_id=2)
    assert to_tuples(read_token_files(spark, output)) == [(1, 0, 1, b"\x02\0\0\0")]
