"""Helpers for building small test inputs and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from textmood.sources.tables import SCHEMAS
from textmood.statements import render_statement

BASE_TIMESTAMP = datetime(2025, 3, 3, tzinfo=UTC)

# Synthetic scores. Columns: word, polarity, subjectivity, intensity, is_modifier.
SMALL_LEXICON = [
    ("good", 0.5, 0.5, 1.0, False),
    ("bad", -0.5, 0.75, 1.0, False),
    ("very", 0.25, 0.25, 2.0, True),
]

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}


def arrow_table(rows, schema):
    fields = [
        (name, _TYPES[data_type])
        for name, data_type in map(str.split, SCHEMAS.get(schema, schema).split(","))
    ]
    return pa.Table.from_pylist(
        [dict(zip(dict(fields), row, strict=True)) for row in rows], pa.schema(fields)
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(rows, schema))


def write_tables(data_dir, **tables):
    """Write every input table to ``data_dir`` as Parquet. Tables are empty unless rows are provided."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(tables.get(name, []), name), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def make_post(
    post_id, text, dataset="shop", received_at=BASE_TIMESTAMP, posted_at=BASE_TIMESTAMP
):
    return post_id, dataset, text, "en", posted_at, received_at


def spelled(number):
    """Encode a number as a unique alphabetic word, since cleaning removes digits."""
    return "q" + "".join("abcdefghij"[int(digit)] for digit in str(number))


def to_tuples(table):
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def evaluate(spark, column_fn, values, data_type="string"):
    """Apply a column function to ``values`` and return the results in input order."""
    df = create_df(spark, list(enumerate(values)), f"id int, value {data_type}")
    return [
        result
        for _, result in sorted(
            to_tuples(df.select("id", column_fn(df["value"]).alias("result")))
        )
    ]


def run_job_sql(name, data_dir):
    """Run a job's SQL statement in DuckDB and return the result."""
    return run_duckdb_query(render_statement(name), data_dir)


def run_duckdb_query(query, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def _row_sort_key(row):
    non_floats = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row
        if type(value) is not float
    ]
    return repr(non_floats), [round(value, 6) for value in row if type(value) is float]


def _sorted_rows(rows):
    return sorted(
        rows if isinstance(rows, list) else to_tuples(rows), key=_row_sort_key
    )


def _values_match(left, right):
    if type(left) is float and type(right) is float:
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two tables or lists of tuples match within floating-point tolerance, ignoring row order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left!r} != {right!r}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
