"""Tests for loading CSV files into tables. All file contents, including the corrupt lines, are synthetic."""

from __future__ import annotations

from decimal import Decimal
from functools import partial
from itertools import count
from unittest.mock import patch

import pytest

from tests import brute_force
from tests.faults import Crash, make_crashing_warehouse
from tests.snapshots import csv_record, make_edge_case_records
from tests.support import (
    assert_rows,
    timestamp_at,
    make_catalog_df,
    event,
    make_events_df,
    get_final_plan,
    find_orphaned_files,
    collect_rows,
    settings,
)
from tillroll import Warehouse, best_records, build_warehouse, cli, schemas
from tillroll.audits.deliveries import validate_event_files
from tillroll.plans import loading
from tillroll.plans.drills import run_until_crash
from tillroll.runtime import checkpoint, create_small_frame
from tillroll.sources.delivery import CsvFile, CsvDialect, InvalidFileError, read_folder

TINY_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "97",
    "spark.sql.files.openCostInBytes": "0",
}


def anonymous(seconds, **fields):
    return event(seconds, session=None, **fields)


def to_csv_line(row):
    return csv_record([row.event_time and row.event_time.isoformat(), *row[1:]])


def write_file(folder, name, lines, header="not,the,right,names", newline="\n"):
    path = folder / name
    path.parent.mkdir(exist_ok=True)
    csv_lines = (
        line if isinstance(line, str) else to_csv_line(line)
        for line in [header, *lines]
    )
    path.write_bytes("".join(text + newline for text in csv_lines).encode())


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "delivery [1]").mkdir()
    return tmp_path / "delivery [1]"


def test_creates_empty_table_for_each_valid_file_name(spark, warehouse, folder):
    invalid_names = ["1.csv", "_b.csv", "c d.csv", "é.csv", "Items.csv"]
    ignored_names = ["e.CSV", "f.csv.bak"]
    for name in [
        "A.csv",
        "a.csv",
        "kept.csv",
        *invalid_names,
        *ignored_names,
        "g.csv/h.csv",
    ]:
        write_file(folder, name, ["ignored"])
    warehouse.write("kept", spark.range(3))
    report = loading.create_event_tables(warehouse, str(folder))
    assert_rows(
        report,
        [
            ("A.csv", "created", "a"),
            ("a.csv", "exists", "a"),
            ("kept.csv", "exists", "kept"),
        ]
        + [(name, "bad_name", None) for name in invalid_names]
        + [(name, "ignored", None) for name in ignored_names],
    )
    assert warehouse.names() == ["a", "kept"]
    assert (warehouse.read("a").schema, warehouse.read("a").count()) == (
        schemas.EVENTS,
        0,
    )
    assert warehouse.read("kept").count() == 3


def test_empty_folder_is_noop_and_missing_folder_raises(warehouse, folder):
    assert_rows(loading.create_event_tables(warehouse, str(folder)), [])
    assert_rows(loading.load_event_files(warehouse, str(folder)), [])
    assert warehouse.names() == []
    with pytest.raises(FileNotFoundError):
        loading.load_event_files(warehouse, str(folder / "missing"))


def test_invalid_line_rejects_only_its_own_file(warehouse, folder):
    rows = [anonymous(0), anonymous(0), anonymous(None, kind="")]
    write_file(folder, "blank.csv", [*rows, ""])
    write_file(folder, "good.csv", rows, header="")
    write_file(folder, "Good.csv", [anonymous(9)], header=to_csv_line(anonymous(5)))
    write_file(folder, "GOOD.csv", [anonymous(7), "2024,,,,,"])
    (folder / "nothing.csv").touch()
    assert_rows(
        loading.load_event_files(warehouse, str(folder)),
        [
            ("blank.csv", "rejected", "blank", 4, 1),
            ("good.csv", "loaded", "good", 3, 0),
            ("Good.csv", "loaded", "good", 1, 0),
            ("GOOD.csv", "rejected", "good", 2, 1),
            ("nothing.csv", "loaded", "nothing", 0, 0),
        ],
    )
    assert_rows(
        loading.read_loaded_events(warehouse, warehouse.names()),
        [("good", *row) for row in [*rows, anonymous(9)]],
    )
    assert_rows(
        loading.load_totals(warehouse, warehouse.names()),
        [
            ("blank", 0, 0, None, None),
            ("good", 4, Decimal(4), timestamp_at(0), timestamp_at(9)),
            ("nothing", 0, 0, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("mode", "seconds"), [("append", [1, 2]), ("resume", [1]), ("replace", [2])]
)
def test_reloading_file_respects_load_mode(warehouse, folder, mode, seconds):
    for second in (1, 2):
        write_file(folder, "a.csv", [anonymous(second)])
        loading.load_event_files(warehouse, str(folder), mode)
    assert_rows(warehouse.read("a"), map(anonymous, seconds))


def test_resume_after_crash_at_any_step_loads_each_file_exactly_once(warehouse, folder):
    for step in count():
        input_dir, table = folder / str(step), f"t{step}"
        write_file(input_dir, f"T{step}.csv", [anonymous(None)] * 2)
        write_file(input_dir, f"t{step}.csv", [anonymous(1)])
        try:
            loading.load_event_files(
                make_crashing_warehouse(warehouse, 2 * step), str(input_dir), "resume"
            )
            break
        except Crash:
            loading.load_event_files(warehouse, str(input_dir), "resume")
        assert_rows(
            warehouse.read(table), [anonymous(None), anonymous(None), anonymous(1)]
        )
    assert step > 5
    assert warehouse.names() == sorted(f"t{n}" for n in range(step + 1))


def test_file_load_is_atomic_and_resume_skips_loaded_files(warehouse, folder):
    for name in ("a.csv", "b.csv"):
        write_file(folder, name, [anonymous(0)])
    loading.create_event_tables(warehouse, str(folder))
    load = partial(
        loading.load_event_files, folder=str(folder), mode="resume", parallel_tables=1
    )
    assert run_until_crash(load, warehouse, publications=1)
    assert (warehouse.read("a").count(), warehouse.read("b").count()) == (1, 0)
    report = load(Warehouse.open(warehouse.spark, warehouse.database))
    assert_rows(
        report.select("file_name", "status"),
        [("a.csv", "already_loaded"), ("b.csv", "loaded")],
    )
    assert find_orphaned_files(warehouse) == set()


def test_resume_rereads_file_modified_after_crash(warehouse, folder):
    write_file(folder, "a.csv", [anonymous(1)])
    load = partial(loading.load_event_files, folder=str(folder), mode="resume")
    assert run_until_crash(load, warehouse, publications=0)
    write_file(folder, "a.csv", [anonymous(2)])
    load(warehouse)
    assert_rows(warehouse.read("a"), [anonymous(2)])


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_rejected_reload_preserves_existing_rows(warehouse, folder, mode):
    for lines, status in (
        ([anonymous(1)], "loaded"),
        ([anonymous(2), "x"], "rejected"),
    ):
        write_file(folder, "a.csv", lines)
        assert_rows(
            loading.load_event_files(warehouse, str(folder), mode).select("status"),
            [(status,)],
        )
        assert_rows(warehouse.read("a"), [anonymous(1)])


def test_append_does_not_rewrite_existing_data_files(warehouse, folder):
    write_file(folder, "a.csv", [anonymous(1)])
    files_after_load = []
    for _ in range(2):
        loading.load_event_files(warehouse, str(folder))
        files_after_load.append(set(warehouse.read("a").inputFiles()))
    assert files_after_load[0] and files_after_load[0] < files_after_load[1]


def test_append_to_attached_table_does_not_modify_external_location(
    spark, warehouse, folder, tmp_path
):
    make_events_df(spark, [anonymous(0)]).write.parquet(str(tmp_path / "theirs"))
    warehouse.attach("a", str(tmp_path / "theirs"), schemas.EVENTS)
    write_file(folder, "a.csv", [anonymous(1)])
    loading.load_event_files(warehouse, str(folder))
    assert_rows(warehouse.read("a"), [anonymous(0), anonymous(1)])
    assert_rows(spark.read.parquet(str(tmp_path / "theirs")), [anonymous(0)])


@pytest.mark.parametrize("line_breaks", [False, True])
def test_line_endings_are_detected_per_file(warehouse, folder, line_breaks):
    multiline_event = anonymous(3, kind="two\r\nlines\n")
    write_file(folder, "unix.csv", [anonymous(1)])
    write_file(folder, "windows.csv", [anonymous(2)], newline="\r\n")
    write_file(folder, "quoted.csv", [multiline_event], newline="\r\n")
    write_file(folder, "stray_return.csv", [",,,,,\r"])
    write_file(folder, "stray_feed.csv", [",,,,,\n,,,,,"], newline="\r\n")
    loading.load_event_files(
        warehouse, str(folder), dialect=CsvDialect("auto", line_breaks)
    )
    expected = [("unix", *anonymous(1)), ("windows", *anonymous(2))] + [
        ("quoted", *multiline_event)
    ] * line_breaks
    assert_rows(loading.read_loaded_events(warehouse, warehouse.names()), expected)


def test_multipart_file_has_one_header_and_records_can_span_parts(
    spark, warehouse, folder
):
    parts = {
        "part-9": 'header\n1,,"a\n',
        "part-10": 'b\nc",\n' + "2,,,\n" * 40,
        "part-11": "",
        "part-12": "3,,,\n",
    }
    (folder / "item.csv").mkdir()
    for name, text in (parts | {"_SUCCESS": ""}).items():
        (folder / "item.csv" / name).write_text(text)
    with settings(spark, TINY_SPLIT_CONF):
        loading.load_catalog(warehouse, str(folder))
        lines = sorted(
            collect_rows(CsvFile.open(spark, str(folder / "item.csv")).numbered_lines())
        )
    expected = [
        (1, 1, "a\nb\nc"),
        *((seq, 2, None) for seq in range(2, 42)),
        (42, 3, None),
    ]
    assert_rows(
        warehouse.read("items").select("seq", "product_id", "category_code"), expected
    )
    assert [text for _, text in lines] == "".join(parts.values()).splitlines()[1:]


@pytest.mark.parametrize("packing", [{}, {"spark.sql.files.maxPartitionNum": "3"}])
def test_multi_split_read_preserves_order_and_skips_only_header(spark, folder, packing):
    lines = [str(n) * (n % 70) for n in range(100)]
    write_file(folder, "a.csv", lines, header="h" * 300)
    with settings(spark, TINY_SPLIT_CONF | packing):
        lines_df = CsvFile.open(spark, str(folder / "a.csv")).numbered_lines()
        assert lines_df.rdd.getNumPartitions() > 2
        assert [text for _, text in sorted(collect_rows(lines_df))] == lines


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_multiline_catalog_records_round_trip_across_splits(
    spark, warehouse, folder, any_scale, newline
):
    records = [
        *make_edge_case_records(60, seed=1),
        (1, 2, '\n\n"\n' + "x\r\n" * 80, '",\n1,2,"'),
    ]
    write_file(
        folder,
        "item.csv",
        map(csv_record, records),
        header='an "odd header',
        newline=newline,
    )
    with settings(spark, TINY_SPLIT_CONF):
        assert loading.load_catalog(warehouse, str(folder), newline=newline)
    assert_rows(
        warehouse.read("items"),
        [(seq, *record) for seq, record in enumerate(records, start=1)],
    )


@pytest.mark.parametrize("batch_rows", [1, 3, 10_000])
def test_records_are_assembled_without_shuffle_for_any_arrow_batch_size(
    spark, folder, batch_rows
):
    raw_records = [f'{n},,"' + 'a ""b""\n' * (n % 5) + '",é' for n in range(60)]
    write_file(folder, "item.csv", raw_records)
    batch_conf = {
        "spark.sql.files.maxPartitionNum": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows),
    }
    with settings(spark, TINY_SPLIT_CONF | batch_conf):
        with patch(
            "tillroll.sources.delivery.checkpoint", wraps=checkpoint
        ) as checkpoint_spy:
            records_df = CsvFile.open(spark, str(folder / "item.csv")).records()
        assert "Exchange" not in get_final_plan(*checkpoint_spy.call_args.args)
    assert_rows(records_df, enumerate(raw_records, start=1))


def test_invalid_utf8_bytes_are_preserved_in_their_record(spark, folder):
    (folder / "item.csv").write_bytes(b"header\n1,\xff\xfe\n2,b\n")
    records_df = CsvFile.open(spark, str(folder / "item.csv")).records()
    assert_rows(
        records_df.selectExpr("seq", "binary(line_text)"),
        [(1, b"1,\xff\xfe"), (2, b"2,b")],
    )


@pytest.mark.parametrize(
    "bad", ["1,2,a", '1,"",a,b', '1,2,"open,b', '1,2,st"ray,b', "1,2.0,a,b", ""]
)
def test_invalid_catalog_creates_no_table_so_load_can_be_retried(
    warehouse, folder, bad
):
    write_file(folder, "item.csv", ["1,2,a,b", bad, "3,4,c,d"])
    with pytest.raises(InvalidFileError, match="first at position 2"):
        loading.load_catalog(warehouse, str(folder))
    assert warehouse.names() == []


@pytest.mark.parametrize("last", ["5,6,e,f", '5,6,"open too'])
def test_unclosed_quote_is_detected_without_buffering_rest_of_file(spark, folder, last):
    write_file(folder, "item.csv", ["1,2,a,b", '1,2,"open', *["3,4,c,d"] * 50, last])
    assert_rows(
        CsvFile.open(spark, str(folder / "item.csv")).records(),
        [(1, "1,2,a,b"), (2, '"')],
    )


def test_catalog_is_required_and_loaded_only_once(warehouse, folder):
    with pytest.raises(FileNotFoundError, match="item.csv"):
        loading.load_catalog(warehouse, str(folder))
    write_file(folder, "item.csv", ["1,,,"])
    assert [loading.load_catalog(warehouse, str(folder)) for _ in range(2)] == [
        True,
        False,
    ]
    assert_rows(warehouse.read("items"), [(1, 1, None, None, None)])


def test_extend_catalog_breaks_ties_by_load_order_and_preserves_existing_files(
    spark, warehouse
):
    warehouse.write(
        "items",
        create_small_frame(spark, [(2**63 - 1, 1, 1, "a", "stored")], schemas.CATALOG),
    )
    original_files = set(warehouse.read("items").inputFiles())
    loading.extend_catalog(
        warehouse,
        make_catalog_df(spark, [(1, 1, "a", "second"), (2, 1, "a", "second")]),
    )
    loading.extend_catalog(
        warehouse,
        make_catalog_df(
            spark, [(2, 1, "a", "third"), (3, 1, "a", "x"), (3, 1, "a", "y")]
        ),
    )
    best_records_df = best_records(warehouse.read("items")).select(
        "product_id", "brand"
    )
    assert_rows(best_records_df, [(1, "stored"), (2, "second"), (3, "x")])
    assert original_files < set(warehouse.read("items").inputFiles())


def test_every_input_line_is_loaded_or_quarantined(spark, warehouse):
    lines_df = create_small_frame(
        spark,
        [(1, "f", to_csv_line(anonymous(0))), (2, "f", ",,x,,,"), (3, "f", "")],
        schemas.RAW_LINES,
    )
    loading.load_with_quarantine(warehouse, lines_df, "saved", "set_aside")
    assert_rows(warehouse.read("saved"), [(1, "f", *anonymous(0))])
    assert_rows(
        warehouse.read("set_aside"),
        [(2, "f", ",,x,,,", "product_id"), (3, "f", "", "layout")],
    )


def test_validates_folder_without_loading(spark, folder):
    write_file(folder, "a.csv", [anonymous(0)] * 5)
    write_file(folder, "b.csv", [anonymous(0)] * 7 + ["x", anonymous(0), ""])
    write_file(folder, "c.csv", [])
    write_file(folder, "damaged.csv.gz", ["x"])
    with settings(spark, TINY_SPLIT_CONF):
        assert_rows(
            validate_event_files(*read_folder(spark, str(folder))),
            [
                ("a.csv", 5, 0, None, "accepted"),
                ("b.csv", 10, 2, 9, "rejected"),
                ("c.csv", 0, 0, None, "accepted"),
                ("damaged.csv.gz", 0, 0, None, "skipped"),
            ],
        )


OCTOBER = [anonymous(59.5), anonymous(None)]
NOVEMBER = [anonymous(60), anonymous(60, product=11)]
RECORDS = [(10, None, None, "zed"), (10, 5, "a.b", None), (10, 6, "a.c", None)]
EXPECTED_ENRICHED_EVENTS = brute_force.enrich_events(
    brute_force.deduplicate_events(OCTOBER + NOVEMBER), RECORDS
)


@pytest.fixture
def delivery(folder):
    events_dir = folder / "events"
    catalog_dir = folder / "catalog"
    write_file(events_dir, "data_2024_oct.csv", OCTOBER)
    write_file(events_dir, "Data_2024_NOV.csv", NOVEMBER)
    write_file(events_dir, "data_2024_dec.csv", [anonymous(500), "x"])
    write_file(events_dir, "data_2024_sept.csv", [anonymous(-500)])
    write_file(events_dir, "customers.csv", ["x"])
    write_file(catalog_dir, "item.csv", map(csv_record, RECORDS))
    return str(events_dir), str(catalog_dir)


def test_build_deduplicates_across_files_and_is_idempotent(warehouse, delivery):
    table_snapshots = []
    for _ in range(2):
        report = build_warehouse(warehouse, *delivery)
        assert_rows(
            report.filter("status = 'rejected'").select("file_name"),
            [("data_2024_dec.csv",)],
        )
        assert_rows(warehouse.read("customers"), EXPECTED_ENRICHED_EVENTS)
        table_snapshots.append(
            {
                name: sorted(map(str, collect_rows(warehouse.read(name))))
                for name in warehouse.names()
            }
        )
    assert table_snapshots[0] == table_snapshots[1]
    event_tables = [f"data_2024_{month}" for month in ("dec", "nov", "oct", "sept")]
    assert list(table_snapshots[0]) == ["customers", *event_tables, "items"]


def test_invalid_catalog_fails_build_and_publishes_no_tables(
    warehouse, folder, delivery
):
    write_file(folder / "catalog", "item.csv", ["x,,,"])
    with pytest.raises(InvalidFileError):
        build_warehouse(warehouse, *delivery)
    assert warehouse.names() == []


def test_individual_cli_commands_match_full_build(spark, warehouse, delivery, capsys):
    def run_cli(*args):
        return cli.run(
            spark, cli.parse_arguments(["--database", warehouse.database, *args])
        )

    events_dir, catalog_dir = delivery
    assert run_cli("load-catalog", events_dir) == cli.EXIT_FAILURE
    assert run_cli("validate", events_dir) == cli.EXIT_FILES_REJECTED
    assert (
        "file_name=data_2024_dec.csv  data_lines=2  invalid_lines=1  first_invalid_line=3"
        in capsys.readouterr().out
    )
    assert run_cli("create-tables", events_dir) == 0
    assert run_cli("load-events", events_dir) == cli.EXIT_FILES_REJECTED
    assert [
        run_cli("load-catalog", catalog_dir),
        run_cli("consolidate"),
        run_cli("clean"),
        run_cli("enrich"),
    ] == [0] * 4
    assert_rows(warehouse.read("customers"), EXPECTED_ENRICHED_EVENTS)
    assert run_cli("add-months") == 0
    assert_rows(warehouse.read("customers"), EXPECTED_ENRICHED_EVENTS)
