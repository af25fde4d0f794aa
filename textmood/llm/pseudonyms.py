"""Format-preserving pseudonymization of personal data (PII) using only Spark expressions.

A keyed permutation maps each valid value to another valid value of the same PII type. Equal values
get the same pseudonym across documents and runs, and distinct values never collide, with no lookup
table and no shuffle.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    get,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    try_to_date,
    upper,
    when,
    zip_with,
)

from textmood.functions.binding import let
from textmood.llm.feistel import permute
from textmood.llm.rows import wrap_rows, unwrap_rows
from textmood.operators.frames import with_struct_fields

Permutation = Callable[[Column, Column], Column]

# Supported date formats. Ambiguous dates are parsed with the first format that matches.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "MMMM d, yyyy",
    "d MMMM yyyy",
)
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# The years 1900 to 2099 have exactly 17 * 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)

_ALPHANUMERIC = string.digits + string.ascii_lowercase


@dataclass(frozen=True)
class PiiType:
    """A PII type's detection regex and pseudonym function, which returns null for invalid values."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Permutation], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<long>")


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    parts = zip_with(
        split(value, pattern),
        replacements,
        lambda segment, replacement: concat_ws("", segment, replacement),
    )
    return array_join(parts, "")


def _permute_digits(
    digits: Column, prefix_length: Column | int, permutation: Permutation
) -> Column:
    """Apply the permutation to all but the first ``prefix_length`` digits."""
    suffix_length = size(digits) - prefix_length
    permuted = permutation(
        F.slice(digits, prefix_length + 1, suffix_length),
        array_repeat(lit(10), suffix_length),
    )
    return concat(F.slice(digits, 1, prefix_length), permuted)


def _with_luhn_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, digit)
            .when(digit > 4, 2 * digit - 9)
            .otherwise(2 * digit)
        )

    total = aggregate(
        transform(reverse(payload), weight_digit),
        lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    return array_append(payload, pmod(-total, lit(10)))


def _pseudonymize_card(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize a card number, preserving the first (network) digit and recomputing the Luhn check digit."""

    def build_pseudonym(digits: Column) -> Column:
        payload = F.slice(digits, 1, size(digits) - 1)
        new_digits = let(_permute_digits(payload, 1, permutation), _with_luhn_digit)
        return when(
            _with_luhn_digit(payload) == digits,
            _replace_matches(value, "[0-9]", new_digits),
        )

    return let(_extract_digits(value), build_pseudonym)


def _pseudonymize_iban(value: Column, permutation: Permutation) -> Column:
    """Permute an IBAN's account digits, preserving its letters and recomputing the two check digits."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def build_iban(bban: Column) -> Column:
        characters = regexp_extract_all(concat(bban, country, lit("00")), lit(r"\w"), 0)
        remainder = aggregate(
            characters,
            lit(0),
            lambda acc, c: concat(acc, conv(c, 36, 10)).cast("int") % 97,
        )
        return format_string("%s%02d%s", country, 98 - remainder, bban)

    new_digits = let(
        _extract_digits(account), lambda digits: _permute_digits(digits, 0, permutation)
    )
    return when(
        build_iban(account) == value,
        let(_replace_matches(account, "[0-9]", new_digits), build_iban),
    )


def _pseudonymize_ssn(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 1-899 (excluding 666), group 1-99 and serial 1-9999."""
    area, group, serial = (split(value, "-")[i].cast("long") for i in range(3))
    symbols = array(area - 1 - (area > 666).cast("long"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("long"),
            parts[1] + 1,
            parts[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, let(permutation(symbols, lit([898, 99, 9999])), format_ssn))


def _pseudonymize_phone(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize a phone number, preserving the digit after a plus sign.

    This maps a North American number consistently with or without its +1 prefix.
    """

    def build_pseudonym(digits: Column) -> Column:
        new_digits = _permute_digits(
            digits, value.startswith("+").cast("int"), permutation
        )
        return when(
            size(digits).between(8, 15), _replace_matches(value, "[0-9]", new_digits)
        )

    return let(_extract_digits(value), build_pseudonym)


def _pseudonymize_ip_address(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def build_pseudonym(octets: Column) -> Column:
        lower_bounds = transform(
            octets,
            lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100),
        )
        radices = transform(
            octets,
            lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )
        permuted = permutation(
            zip_with(octets, lower_bounds, lambda a, b: a - b), radices
        )
        new_octets = zip_with(
            permuted, lower_bounds, lambda a, b: (a + b).cast("string")
        )
        return when(array_max(octets) <= 255, array_join(new_octets, "."))

    return let(split(value, r"\.").cast("array<long>"), build_pseudonym)


def _pseudonymize_date(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize a date within 1900-2099. The input format is preserved and does not affect the mapping."""
    first_day, (high_radix, low_radix) = lit(_FIRST_DAY).cast("date"), _DAY_RADICES

    def build_pseudonym(parsed_dates: Column) -> Column:
        day_offset = datediff(get(array_compact(parsed_dates), 0), first_day)

        def format_date(symbols: Column) -> Column:
            new_date = date_add(
                first_day, (symbols[0] * low_radix + symbols[1]).cast("int")
            )
            formats = enumerate(DATE_FORMATS)
            return coalesce(
                *[
                    when(parsed_dates[i].isNotNull(), date_format(new_date, fmt))
                    for i, fmt in formats
                ]
            )

        permuted = permutation(
            array(floor(day_offset / low_radix), day_offset % low_radix),
            lit([high_radix, low_radix]),
        )
        return when(
            day_offset.between(0, high_radix * low_radix - 1),
            let(permuted, format_date),
        )

    return let(
        array(*[try_to_date(value, fmt) for fmt in DATE_FORMATS]), build_pseudonym
    )


def _pseudonymize_email(value: Column, permutation: Permutation) -> Column:
    """Pseudonymize an email address, preserving character classes, case, punctuation and the top-level domain."""
    pattern = r"[A-Za-z0-9](?=.*\.)"

    def decode_symbol(original_char: Column, symbol: Column) -> Column:
        new_char = substr(
            lit(_ALPHANUMERIC),
            symbol + when(original_char <= "9", 1).otherwise(11),
            lit(1),
        )
        return when(original_char <= "Z", upper(new_char)).otherwise(new_char)

    def build_pseudonym(characters: Column) -> Column:
        symbols = transform(
            characters, lambda c: F.ascii(lower(c)) - when(c <= "9", 48).otherwise(97)
        )
        radices = transform(characters, lambda c: when(c <= "9", 10).otherwise(26))
        return _replace_matches(
            value,
            pattern,
            zip_with(characters, permutation(symbols, radices), decode_symbol),
        )

    return let(regexp_extract_all(value, lit(pattern), 0), build_pseudonym)


# All quantifiers are bounded so that matching takes linear time on any input.
PII_TYPES = (
    PiiType(
        "email",
        r"\w[\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    PiiType(
        "card",
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    PiiType("ssn", r"\d{3}-\d{2}-\d{4}", _pseudonymize_ssn),
    PiiType(
        "ip", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ip_address
    ),
    PiiType(
        "date",
        rf"\d{{4}}[-/]\d\d[-/]\d\d|(?:\d\d[./]\d\d[./]|{_MONTH} \d\d?, |\d\d? {_MONTH} )\d{{4}}",
        _pseudonymize_date,
    ),
    PiiType(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+1(?:[ .-]?\d){10}|\+[2-9](?:[ ().-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
)


def pseudonymize(
    docs: DataFrame, key: str, pii_types: tuple[PiiType, ...] = PII_TYPES
) -> DataFrame:
    """Pseudonymize PII in ``text`` and add ``n_replaced`` and ``replaced_kinds`` (in order of appearance).

    A match must not be adjacent to a letter or digit. Values that fail validation are left unchanged,
    such as a card number or IBAN with a bad checksum, an octet over 255 or a nonexistent date. Text
    without PII is returned unchanged, including null.

    The pseudonyms can be reversed by anyone with ``key`` or with access to the query plan, which
    contains a digest of the key. Like any permutation, this one may map a value to itself, with
    probability 1/N for a format with N possible values.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    pattern = rf"(?<![A-Za-z0-9])(?:{'|'.join(pii_type.pattern for pii_type in pii_types)})(?![A-Za-z0-9])"
    text = col("row.text").cast("string")
    # Every PII type contains a digit or "@", and checking for those is much cheaper than running the full regex.
    matches = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(pattern), 0)
    ).otherwise(array())
    values = transform(matches, lambda value: _with_pseudonym(value, key, pii_types))
    annotated_df = with_struct_fields(wrap_rows(docs), struct(values.alias("values")))

    replaced_values = F.filter("values", lambda value: value["pseudonym"].isNotNull())
    replacements = transform(
        "values", lambda value: coalesce(value["pseudonym"], value["original"])
    )
    return unwrap_rows(
        annotated_df,
        text=when(
            size(replaced_values) > 0, _replace_matches(text, pattern, replacements)
        ).otherwise(text),
        n_replaced=size(replaced_values).cast("long"),
        replaced_kinds=replaced_values["kind"],
    )


def _with_pseudonym(value: Column, key: str, pii_types: tuple[PiiType, ...]) -> Column:
    def try_pii_type(pii_type: PiiType) -> Column:
        pseudonym = pii_type.pseudonym(
            value,
            lambda symbols, radices: permute(symbols, radices, key, pii_type.name),
        )
        result = struct(
            lit(pii_type.name).alias("kind"),
            value.alias("original"),
            pseudonym.alias("pseudonym"),
        )
        return when(value.rlike(f"^(?:{pii_type.pattern})$"), result)

    return coalesce(*map(try_pii_type, pii_types))
