"""Parse CSV file contents stored in a single string into records and fields.

Spark's CSV reader expects all files to share a header and silently repairs malformed quoting. Each
upload has its own header and malformed uploads must be reported, so they are parsed with regexes.
All quantifiers are possessive, so matching takes linear time and constant stack for any file size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_csv,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

from textmood.functions.binding import let

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|[^",\n]*+)'
_FILE = rf"\A(?:{_FIELD}[,\n])*+{_FIELD}\z"
_RECORD = r'(?:[^"\n]++|"[^"]*+")++'

# Matches a field like Spark's CSV reader: backslash escapes, and the first comma after the closing quote ends it.
_LENIENT_FIELD = r'(?s)(?<![^,])(?:"(?:[^"\\]++|\\.?)*+)?[^,]*+'
_NARROW_FIELDS = [f"field_{index}" for index in range(32)]


def _strip_bom(content: Column) -> Column:
    return when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))).otherwise(
        content
    )


def _null_if_empty(field: Column) -> Column:
    return when(field != "", field)


def normalize_file(content: Column) -> Column:
    """Strip a leading byte order mark (BOM) and convert CRLF to LF."""
    return replace(_strip_bom(content), lit("\r\n"), lit("\n"))


def is_well_quoted(normalized_content: Column) -> Column:
    """Return whether all double quotes either enclose a whole field or are escaped by doubling inside one."""
    return normalized_content.rlike(_FILE)


def split_records(normalized_content: Column) -> Column:
    """Split a file with valid quoting into records, skipping empty lines outside quotes."""
    return regexp_extract_all(normalized_content, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record with valid quoting into values. Empty fields become null, even if quoted."""

    def parse_field(field: Column) -> Column:
        inner = substr(field, lit(2), length(field) - 2)
        unquoted = replace(inner, lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unquoted)
            .otherwise(field)
        )

    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return transform(
        when(record.contains('"'), raw_fields).otherwise(split(record, ",")),
        parse_field,
    )


def split_lines(content: Column) -> Column:
    """Split a file into physical lines, dropping those with nothing but spaces and control characters."""
    lines = split(_strip_bom(content), r"[\r\n]")
    return F.filter(lines, lambda line: line.rlike(r"[^\x00- ]"))


def count_line_fields(line: Column) -> Column:
    """Count the fields in a physical line. An unclosed quote extends to the end of the line."""
    return regexp_count(line, lit(_LENIENT_FIELD))


def split_line_fields(line: Column) -> Column:
    """Parse a physical line like Spark's CSV reader with default options. The result may be null-padded.

    ``from_csv`` requires a fixed schema, so wide lines are parsed one field at a time.
    """

    def parse_field(field: Column) -> Column:
        unquoted = from_csv(field, "value string")["value"]
        return when(field.startswith('"'), unquoted).otherwise(_null_if_empty(field))

    parsed = from_csv(line, ", ".join(f"{name} string" for name in _NARROW_FIELDS))
    padded_values = let(
        parsed, lambda row: array(*[row[name] for name in _NARROW_FIELDS])
    )
    return (
        when(~line.contains('"'), transform(split(line, ","), _null_if_empty))
        .when(size(split(line, ",")) <= len(_NARROW_FIELDS), padded_values)
        .otherwise(
            transform(regexp_extract_all(line, lit(_LENIENT_FIELD), 0), parse_field)
        )
    )
