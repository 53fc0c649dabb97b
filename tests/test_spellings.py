"""Tests for accepted CSV field formats and their parsed values. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, settings
from tillroll import schemas
from tillroll.runtime import create_small_frame
from tillroll.sources.records import parse_records, sorted_out_lines

UUID = "0123abcd-0000-4000-8000-00000000000f"


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


VALID_VALUES = {
    "event_time": {
        "2022-10-01": utc(2022, 10, 1),
        "2022-10-01 00:00:00 UTC": utc(2022, 10, 1),
        "2022-10-01 02:00:00+02": utc(2022, 10, 1),
        "2022-09-30T20:30:00-03:30": utc(2022, 10, 1),
        "2022-10-01 15:59:00+15:59": utc(2022, 10, 1),
        '"2024-02-29T23:59:59.000001Z"': utc(2024, 2, 29, 23, 59, 59, 1),
        "2024-03-10 02:30:00.5": utc(2024, 3, 10, 2, 30, 0, 500_000),
        "1582-10-10": utc(1582, 10, 10),
    },
    "event_type": {
        '""': "",
        '"x""y"': 'x"y',
        '"p\\q,"': "p\\q,",
        " View ": " View ",
        "NULL": "NULL",
        "表示": "表示",
    },
    "product_id": {" 12 ": 12, "+0": 0, '" -2147483648"': -(2**31), "0" * 50 + "7": 7},
    "price": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00" + "4" + "9" * 60: Decimal("1.00"),
        " 999999.994 ": Decimal("999999.99"),
        "+.5": Decimal("0.50"),
        "0" * 50 + "7.": Decimal("7.00"),
    },
    "user_id": {"9007199254740993": 2**53 + 1, "-9223372036854775808": -(2**63)},
    "user_session": {
        UUID: UUID,
        "{0123ABCD00004000800000000000000F}": UUID,
        "0123-abcd-0000-4000-8000-0000-0000-000f": UUID,
    },
}

INVALID_VALUES = {
    "event_time": [
        "2022",
        "2023-02-29",
        "2022-13-01",
        "0000-01-01",
        "2022-10-01Z",
        "2022-10-01 00:00",
        "2022-10-01 24:00:00",
        "2022-10-01 00:00:60",
        "2022-10-01 00:00:00.",
        "2022-10-01 00:00:00.1234567",
        "2022-10-01 00:00:00+16",
        "2022-10-01 00:00:00 CET",
        " 2022-10-01",
        "now",
        "",
    ],
    "product_id": ["1.0", "2147483648", "1e3", "\t1", "1 2", "+", " ", "١٢", ""],
    "price": [
        "999999.995",
        "-999999.995",
        "1,5",
        "1e2",
        ".",
        "1.2.3",
        "NaN",
        "9" * 60,
        "",
    ],
    "user_id": ["9223372036854775808", "NULL", ""],
    "user_session": [
        UUID[:-1],
        f"{{{UUID}",
        f" {UUID}",
        f"{UUID}-",
        "01-" + "0" * 30,
        f"{{{{{UUID}}}}}",
        "",
    ],
}


def make_line_with_field(column, raw_value):
    return ",".join(
        raw_value if name == column else "" for name in schemas.EVENT_COLUMNS
    )


def parse(spark, lines, schema=schemas.EVENTS, **options):
    lines_df = create_small_frame(
        spark, [(line,) for line in lines], "line_text string"
    )
    rows_by_line = {
        row["line_text"]: row
        for row in parse_records(lines_df, schema, **options).toArrow().to_pylist()
    }
    return [rows_by_line[line] for line in lines]


@pytest.mark.parametrize("column", VALID_VALUES)
def test_valid_values_parse_regardless_of_session_config(spark, column):
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        rows = parse(
            spark,
            [
                make_line_with_field(column, raw_value)
                for raw_value in VALID_VALUES[column]
            ],
        )
    assert [row[column] for row in rows] == list(VALID_VALUES[column].values())
    assert all(row["is_valid"] and row["faults"] == [] for row in rows)


@pytest.mark.parametrize("column", INVALID_VALUES)
def test_invalid_values_are_reported_as_field_errors(spark, column):
    rows = parse(
        spark,
        [make_line_with_field(column, f'"{text}"') for text in INVALID_VALUES[column]],
    )
    assert [row["faults"] for row in rows] == [
        [{"field": column, "raw_value": text}] for text in INVALID_VALUES[column]
    ]
    assert not any(row["is_valid"] for row in rows)


def test_unquoted_empty_fields_parse_as_null(spark):
    (row,) = parse(spark, [",,,,,"])
    assert row["is_valid"]
    assert [row[name] for name in schemas.EVENT_COLUMNS] == [None] * 6


def test_malformed_line_reports_single_layout_error(spark):
    wrong_field_count = ["", "x,,,,", "x,,,,,,", '"x",,,,', '"x,",,,,']
    invalid_quoting = [',"open,,,,', ',st"ray,,,,', ',"a"b,,,,', ', "a",,,,']
    for row in parse(
        spark, [*wrong_field_count, *invalid_quoting, ",,,,,\r", ',"a\nb",,,,']
    ):
        assert row["faults"] == [{"field": "layout", "raw_value": row["line_text"]}]


def test_line_breaks_option_applies_only_to_quoted_fields(spark):
    quoted, unquoted = parse(
        spark, ['1,2,"a\r\nb",', "1,2,a\nb,"], schemas.PRODUCTS, line_breaks=True
    )
    assert quoted["category_code"] == "a\r\nb"
    assert not unquoted["is_valid"]


def test_long_field_is_not_truncated(spark):
    text = 'ab"' * 300_000
    (row,) = parse(
        spark, [make_line_with_field("event_type", '"' + text.replace('"', '""') + '"')]
    )
    assert row["event_type"] == text


def test_non_utf8_bytes_are_invalid(spark):
    lines_df = spark.range(1).select(
        F.lit(b",caf\xe9,,,,").cast("string").alias("line_text")
    )
    assert_rows(parse_records(lines_df, schemas.EVENTS).select("is_valid"), [(False,)])


def test_quarantine_preserves_raw_line_and_lists_invalid_fields(spark):
    header = ",".join(schemas.EVENT_COLUMNS)
    lines_df = create_small_frame(
        spark, [(1, "f", ",,,,,"), (2, "f", header), (3, "g", "")], schemas.RAW_LINES
    )
    invalid_fields = "event_time,product_id,price,user_id,user_session"
    with sorted_out_lines(lines_df) as (valid_df, invalid_df):
        assert_rows(valid_df, [(1, "f", *[None] * 6)])
        assert_rows(
            invalid_df, [(2, "f", header, invalid_fields), (3, "g", "", "layout")]
        )
