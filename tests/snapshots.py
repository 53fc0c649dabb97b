"""Build small synthetic test snapshots: one empty, and one with edge cases such as ties, nulls and extreme values."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import T0, Event
from tillroll import schemas
from tillroll.sources.snapshot import CATALOG_DELIVERIES, PENDING_TABLES, RESENT_TABLE

SCHEMAS = {
    "shop_events": schemas.EVENT_LOG,
    **dict.fromkeys([*PENDING_TABLES, RESENT_TABLE], schemas.EVENTS),
    "product_catalog": schemas.CATALOG,
    "catalog_additions": schemas.CATALOG,
    "event_files": StructType().add("file_name", "string").add("header_line", "string"),
    "event_lines": schemas.RAW_LINES,
    **dict.fromkeys(CATALOG_DELIVERIES, schemas.RAW_RECORDS),
}

USERS = [1, 1, 1, 2, 3, 4, -5, 2**63 - 1, None]
SESSIONS = ["a", "a", "a", "b", "c", "", None]
PRODUCTS = [7, 7, 7, 0, 1, 2, 3, 4, 5, -(2**31), 2**31 - 1, None]
EVENT_TYPES = (
    ["view"] * 4
    + ["cart"] * 3
    + ["purchase"] * 3
    + ["remove_from_cart", "Purchase", " cart", "", "表示", None]
)
PRICES = [
    *map(
        Decimal, ["1.00", "1.00", "3.00", "3.01", "0.33", "0.00", "-4.50", "999999.99"]
    ),
    None,
]
# Events cluster around a few timestamps on minute, day, month and daylight saving time boundaries.
TIME_OFFSETS_SECONDS = [
    0,
    59,
    60,
    1_860,
    3_660,
    86_460,
    194_460,
    198_060,
    2_592_059,
    7_948_859,
    8_121_660,
]
JITTER_US = [
    0,
    0,
    0,
    1,
    499_999,
    500_000,
    999_999,
    1_000_000,
    1_000_001,
    2_000_000,
    3_000_000,
    -1,
    -1_000_000,
]

CATEGORY_CODES = [
    "a",
    "a.b",
    "a.b.c",
    "a..c",
    ".b",
    "b.",
    "A.b",
    " a",
    "é.x",
    "é.x",
    "",
    ".",
    None,
    None,
]
BRANDS = ["zed", "Zed", "zed ", "", "NULL", 'two\n"lines",\\', None, None]

FILES = [
    "data_2023_oct.csv",
    "DATA_2023_OCT.csv",
    "data_202x_1_3.csv",
    "other.csv",
    "data_2023_nov.CSV",
    "old/x.csv",
]
FILES_WITHOUT_LINES = ["no.csv", "_x.csv", "upload 12:30.csv"]
CORRUPT_FILE = "data_2023_dec.csv"
VALID_FIELDS = [
    [
        "2023-10-01",
        "2023-10-01T00:00:01Z",
        "2023-10-01 02:00:00.5+02",
        '"2023-09-30 20:30:02-03:30"',
        "",
    ],
    ["view", '"view"', '""', "", '"a,""b"""', "x\\"],
    ["7", " +007 ", '"0"', ""],
    ["1.005", "-1.005", ".5", "7.", " 999999.994", ""],
    ["1", "-9223372036854775808", ""],
    ["0123abcd-0000-4000-8000-00000000000f", "{0123ABCD00004000800000000000000F}", ""],
]
# Deliberately corrupt fields.
INVALID_FIELDS = [
    '""',
    "2023",
    "2023-02-29",
    "1,5",
    '"open',
    'st"ray',
    "1e3",
    "999999999999999999999",
    "NULL",
    " ",
]


def make_edge_case_events(count: int, seed: int) -> list[Event]:
    choice = random.Random(seed).choice

    def make_event() -> Event:
        event_time = T0 + timedelta(
            seconds=choice(TIME_OFFSETS_SECONDS), microseconds=choice(JITTER_US)
        )
        return Event(
            choice([event_time] * 15 + [None]),
            *map(choice, (EVENT_TYPES, PRODUCTS, PRICES, USERS, SESSIONS)),
        )

    events = [make_event() for _ in range(count)]
    return events + [choice(events) for _ in range(count // 10)]


def make_edge_case_records(count: int, seed: int) -> list[tuple]:
    choice = random.Random(seed).choice
    products = [product for product in PRODUCTS if product != 5] + list(
        range(100 + seed, 125 + seed)
    )
    return [
        (
            choice(products),
            choice([2**53 + 1, 2**53 + 2, -1, None]),
            choice(CATEGORY_CODES),
            choice(BRANDS),
        )
        for _ in range(count)
    ]


def with_seq(rows: Iterable[tuple]) -> list[tuple]:
    """Prepend an increasing ``seq`` to each row, starting below zero with progressively larger gaps."""
    return [(index**3 - 1_000, *row) for index, row in enumerate(rows)]


def write_edge_case_snapshot(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def sample_arrival_offset(row: Event) -> timedelta:
        """Return a sort key that roughly follows event time, with some rows arriving up to two days late."""
        return (row.event_time or T0) - T0 + timedelta(days=2 * rng.random() ** 3)

    file_names = [*FILES, CORRUPT_FILE, *FILES_WITHOUT_LINES]
    tables = {
        "shop_events": with_seq(
            sorted(make_edge_case_events(900, seed), key=sample_arrival_offset)
        ),
        **{
            name: make_edge_case_events(150, seed + index)
            for index, name in enumerate(PENDING_TABLES, start=1)
        },
        "product_catalog": with_seq(make_edge_case_records(90, seed)),
        "catalog_additions": with_seq(make_edge_case_records(60, seed + 5)),
        "event_files": [(name, rng.choice(['"odd', None])) for name in file_names],
        "event_lines": with_seq(_make_edge_case_lines(300, seed)),
        "catalog_lines": with_seq(
            (csv_record(record),) for record in make_edge_case_records(90, seed)
        ),
        "catalog_update_lines": with_seq(
            (f"{a},{b},x,",) for a in [*INVALID_FIELDS, "\r"] for b in INVALID_FIELDS
        ),
        RESENT_TABLE: make_edge_case_events(150, seed + 9),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_snapshot(folder, tables)


def write_empty_snapshot(folder: Path) -> str:
    return write_snapshot(folder, {})


def write_snapshot(folder: Path, tables: Mapping[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def write_parquet(path: Path, rows: Iterable[tuple], schema: StructType) -> None:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def csv_record(values: Iterable) -> str:
    def format_field(value) -> str:
        if isinstance(value, str):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    return ",".join(map(format_field, values))


def _make_edge_case_lines(count: int, seed: int) -> list[tuple[str, str]]:
    choice = random.Random(seed).choice
    lines = []
    for _ in range(count):
        file_name = choice([*FILES, CORRUPT_FILE, CORRUPT_FILE, "data_2023_not.csv"])
        fields = [choice(variants) for variants in VALID_FIELDS]
        if file_name == CORRUPT_FILE and choice([True, True, False]):
            fields[choice(range(6))] = choice(INVALID_FIELDS)
        lines.append((file_name, ",".join(fields)))
    return [*lines, (CORRUPT_FILE, "")]
