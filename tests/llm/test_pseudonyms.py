"""Tests for format-preserving pseudonymization. All keys, addresses, numbers and dates are synthetic."""

import hashlib
import ipaddress
import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    check_passthrough_and_select,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, evaluate, to_tuples
from textmood.llm.feistel import ROUNDS, permute
from textmood.llm.pseudonyms import pseudonymize

KEY = "test key"

VALID = {
    "email": [
        "Jo.Doe7@mail3.example.com",
        "jo.doe7@MAIL3.example.com",
        "x+tag@example.org",
    ],
    "iban": [
        "GB82 WEST 1234 5698 7654 32",
        "GB82WEST12345698765432",
        "DE89370400440532013000",
    ],
    "card": [
        "4111 1111 1111 1111",
        "4111111111111111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "ssn": ["123-45-6789", "123-45-6789", "899-99-9999", "001-01-0001"],
    "ip": ["192.0.2.55", "192.0.2.55", "255.255.255.255", "10.9.100.99"],
    "phone": [
        "+1 (017) 555-0143",
        "017-555-0143",
        "+44 20 7946 0958",
        "(202) 555-0100",
    ],
}
INVALID = [
    "4111111111111112",
    "GB83 WEST 1234 5698 7654 32",
    "666-12-3456",
    "123-00-4567",
    "192.0.2.256",
    "1.2.3.4.5",
    "2023-02-29",
    "1899-12-31",
    "31/31/2020",
    "x4111111111111111",
    "version 2.0. of 1999, 12345",
    "a@b",
]


def run_pseudonymize(spark, texts, key=KEY):
    result_df = pseudonymize(create_documents_df(spark, list(enumerate(texts))), key)
    return [(text, pii_types) for _, text, _, pii_types in sorted(to_tuples(result_df))]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def is_valid(pii_type, value):
    stripped = re.sub(r"\W", "", value)
    validators = {
        "card": lambda: sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(stripped[::-1])
        )
        % 10
        == 0,
        "iban": lambda: int(
            "".join(str(int(char, 36)) for char in stripped[4:] + stripped[:4])
        )
        % 97
        == 1,
        "ssn": lambda: re.fullmatch(
            r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", value
        ),
        "ip": lambda: ipaddress.ip_address(value),
    }
    return validators.get(pii_type, lambda: True)()


def reference_feistel(symbols, radices, tweak):
    derived_key = hashlib.sha256(f"{tweak}:{KEY}".encode()).hexdigest()
    state = list(symbols)
    for round_index in range(ROUNDS):
        for pos in range(round_index % 2, len(state), 2):
            message = f"{derived_key}:{round_index}:{radices}:{state[1 - round_index % 2 :: 2]}:{pos}"
            state[pos] = (
                state[pos] + int(hashlib.sha256(message.encode()).hexdigest()[:15], 16)
            ) % radices[pos]
    return state


def test_feistel_network_is_invertible_permutation(spark):
    radices = [7, 10, 3]
    domain = [list(symbols) for symbols in product(*map(range, radices))]
    permuted = evaluate(
        spark,
        lambda value: permute(value, lit(radices), KEY, "t"),
        domain,
        "array<int>",
    )
    assert permuted == [reference_feistel(symbols, radices, "t") for symbols in domain]
    assert sorted(permuted) == domain != permuted
    restored = evaluate(
        spark,
        lambda value: permute(value, lit(radices), KEY, "t", inverse=True),
        permuted,
        "array<int>",
    )
    assert restored == domain


def test_pseudonyms_are_valid_and_consistent_across_formats(spark):
    cases = [
        (pii_type, value) for pii_type, examples in VALID.items() for value in examples
    ]
    results = run_pseudonymize(spark, [f"see <{value}>." for _, value in cases])
    pseudonyms = {value: text[5:-2] for (_, value), (text, _) in zip(cases, results)}
    for (pii_type, value), (text, pii_types) in zip(cases, results):
        assert (text, pii_types) == (f"see <{pseudonyms[value]}>.", [pii_type])
        assert pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)
        assert is_valid(pii_type, pseudonyms[value])
    for first, second, *_ in VALID.values():
        assert (
            len(
                {
                    re.sub(r"\W", "", pseudonyms[value]).lower()[-10:]
                    for value in (first, second)
                }
            )
            == 1
        )


def test_dates_map_one_to_one_across_formats(spark):
    formats = ["%Y-%m-%d", "%Y/%m/%d", "%d.%m.%Y", "%m/%d/%Y", "%B %d, %Y", "%d %B %Y"]
    dates = [
        date(1900, 1, 1),
        date(2099, 12, 31),
        *[date(2024, 1, 1) + timedelta(offset) for offset in range(366)],
    ]
    results = run_pseudonymize(
        spark, ["; ".join(map(day.strftime, formats)) for day in dates]
    )
    mapped_dates = [
        {datetime.strptime(part, fmt) for part, fmt in zip(text.split("; "), formats)}
        for text, _ in results
    ]
    assert all(pii_types == ["date"] * len(formats) for _, pii_types in results)
    assert {len(date_set) for date_set in mapped_dates} == {1} and len(
        set.union(*mapped_dates)
    ) == len(dates)
    assert len({day.year for day in set.union(*mapped_dates)}) > 100


def test_skips_invalid_values_and_output_depends_on_key(spark):
    text = " | ".join(
        [*INVALID, "192.0.2.55 4111111111111111 +1 (202) 555-0100 4111111111111111!!"]
    )
    ((first, pii_types),), ((second, _),) = run_pseudonymize(
        spark, [text]
    ), run_pseudonymize(spark, [text], "another test key")
    assert first.split(" | ")[:-1] == INVALID and pii_types == [
        "ip",
        "card",
        "phone",
        "card",
    ]
    assert len({text, first, second}) == 3
    with pytest.raises(ValueError, match="key"):
        run_pseudonymize(spark, [text], "")


def test_edge_case_rows_pass_through_unchanged(spark):
    rows = [
        *edge_case_rows(),
        (1, "1" * 200_000),
        (2, "a." * 100_000 + "@"),
        (3, "1." * 100_000),
    ]
    result_df = pseudonymize(with_conflicting_columns(spark, rows, "n_replaced"), KEY)
    assert_same_rows(
        check_passthrough_and_select(result_df, "doc_id", "text", "n_replaced"),
        [(*row, 0) for row in rows],
    )


def test_replaces_all_matches_in_long_text(spark):
    ((text, pii_types),) = run_pseudonymize(spark, ["é 192.0.2.55\n" * 5000])
    assert (
        len(pii_types) == 5000
        and len(set(text.splitlines())) == 1
        and "192.0.2.55" not in text
    )
