"""Small test corpora. All texts are synthetic."""

import random
import re

from tests.support import create_df

SCHEMA = "doc_id bigint, text string"

# Names the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = [
    "row",
    "version",
    "n",
    "key",
    "count",
    "counts",
    "values",
    "found",
    "dropped",
    "place",
    "size",
    "a.b",
]


def random_text(rng, num_words, vocab_size=5000):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text):
    return text.encode().lower().decode()


def edge_case_rows(first_id=100_000):
    """Return rows with null, empty, blank, unusual and very long texts, a duplicate row, a duplicate id and null ids."""
    rng = random.Random(1)
    dup_text = random_text(rng, 40)
    long_text = random_text(rng, 30_000)
    texts = [
        None,
        "",
        " \t\x0b\x0c\r",
        "\n\n",
        "one",
        "É é İ\x1c😀 \x00",
        "x" * 50_000,
        "la " * 5000,
        long_text,
    ]
    rows = list(enumerate([*texts, long_text + " end"], first_id))
    return [
        *rows,
        (-1, dup_text),
        (-1, dup_text),
        (-2, dup_text.upper()),
        (-2, "other"),
        (None, dup_text),
        (None, None),
    ]


def create_documents_df(spark, rows):
    return create_df(spark, rows, SCHEMA)


def with_conflicting_columns(spark, rows, *output_columns):
    """Create documents with extra columns, all set to ``own``, whose names collide with internal and output columns."""
    extra_columns = [*INTERNAL_COLUMN_NAMES, *output_columns]
    schema = ", ".join([SCHEMA, *[f"{name} string" for name in extra_columns]])
    return create_df(
        spark, [(*row, *["own"] * len(extra_columns)) for row in rows], schema
    )


def check_passthrough_and_select(result_df, *columns):
    """Assert that input columns with internal names are unchanged, then return the selected columns as row tuples."""
    table = result_df.toArrow()
    assert len(set(table.column_names)) == table.num_columns
    assert all(
        table[name].to_pylist() == ["own"] * len(table)
        for name in INTERNAL_COLUMN_NAMES
    )
    return [tuple(row.values()) for row in table.select(list(columns)).to_pylist()]
