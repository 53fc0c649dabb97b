"""Parsing and formatting expressions for the formats accepted in input CSV files.

Spark's CSV reader and casts are lenient: they parse ``2024`` as a timestamp, ``1,5`` as 15 and ``""`` as
null. These expressions accept only the documented formats and return null for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_UNQUOTED_FIELD = r'[^",\r\n]*+'
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = f"(?:{_QUOTED_FIELD}|{_UNQUOTED_FIELD})"

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_ZONE = r"(?: UTC|Z|[+-](?:0\d|1[0-5])(?::[0-5]\d)?)"
_INTEGER = r" *+[+-]?\d++ *+"
_DECIMAL = r" *+[+-]?(?:\d++\.?\d*+|\.\d++) *+"
_UUID_DIGITS = r"\p{XDigit}{4}(?:-?\p{XDigit}{4}){7}"
_UUID = rf"{_UUID_DIGITS}|\{{{_UUID_DIGITS}\}}"
# Start position and length of each of the five groups within a UUID's 32 hex digits.
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
_CANONICAL_UUID = "-".join(
    f"[0123456789abcdef]{{{length}}}" for _, length in _UUID_GROUPS
)


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in the string."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def has_valid_quoting(record: Column) -> Column:
    """Return whether every field in the record is well formed, regardless of the field count."""
    return matches(record, f"{_FIELD}(?:,{_FIELD})*+")


def split_fields(record: Column, num_fields: int, line_breaks: bool = False) -> Column:
    """Split a record into fields, preserving quotes. Return null unless it has ``num_fields`` well-formed fields.

    ``line_breaks`` allows line breaks inside quoted fields.
    """
    is_one_line = ~(record.contains("\n") | record.contains("\r"))
    well_formed = matches(record, ",".join([_FIELD] * num_fields))
    # Fast path: most records have no quotes, or no quoted commas, and need no regex extraction.
    is_simple = (count_occurrences(record, ",") == num_fields - 1) & (
        (is_one_line & ~record.contains('"')) | well_formed
    )
    return (
        F.when(~F.is_valid_utf8(record) | ~(is_one_line | F.lit(line_breaks)), None)
        .when(is_simple, F.split(record, ","))
        .when(
            well_formed,
            F.regexp_extract_all(
                F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
            ),
        )
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field. An unquoted empty field is null, whereas ``""`` is the empty string."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).when(field != "", field)


def quote(text: Column) -> Column:
    """Format a string as a CSV field, quoting it only when needed. This is the inverse of ``unquote``."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (
        F.when(text.isNull(), "")
        .when((text != "") & matches(text, _UNQUOTED_FIELD), text)
        .otherwise(quoted)
    )


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp like ``2025-01-31 08:05:00.250000 UTC``, regardless of the session time zone."""
    utc_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    date_time = F.substring_index(utc_ntz.cast("string"), ".", 1)
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    return F.concat(
        date_time, F.lit("."), F.lpad(micros.cast("string"), 6, "0"), F.lit(" UTC")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a valid date with an optional time and time zone. The time zone defaults to UTC."""
    with_zone = (
        F.when(matches(text, _DATE + _TIME + _ZONE), text)
        .when(matches(text, _DATE + _TIME), F.concat(text, F.lit("Z")))
        .when(matches(text, _DATE), F.concat(text, F.lit(" 00:00:00Z")))
    )
    return with_zone.try_cast("timestamp_ltz")


def parse_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse an optionally signed integer that fits ``data_type``, ignoring surrounding spaces."""
    return F.when(matches(text, _INTEGER), text).try_cast(data_type)


def parse_decimal(text: Column, data_type: DataType | str) -> Column:
    """Parse an optionally signed decimal, rounding half away from zero to the scale of ``data_type``."""
    return F.when(matches(text, _DECIMAL), text).try_cast(data_type)


def parse_uuid(text: Column) -> Column:
    """Normalise a UUID to lowercase 8-4-4-4-12 form, accepting any case and optional hyphens and braces."""
    digits = F.lower(F.replace(F.btrim(text, F.lit("{}")), F.lit("-")))
    groups = (digits.substr(start, length) for start, length in _UUID_GROUPS)
    return F.when(matches(text, _CANONICAL_UUID), text).when(
        matches(text, _UUID), F.concat_ws("-", *groups)
    )
