"""Tests that warehouse tables stay consistent after failed writes and crashes at any step."""

from __future__ import annotations

import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.faults import Crash, make_crashing_warehouse
from tests.support import assert_rows, list_data_files, to_local_path, collect_rows
from tillroll.runtime import shared_folder, create_small_frame, unique_name
from tillroll.sources.warehouse import TableExistsError, Warehouse

EXISTING_ROWS = [(1, "a"), (2, "b"), (3, "c")]


def table(spark, rows):
    return create_small_frame(spark, rows, "value int, part string")


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("keep", EXISTING_ROWS),
        ("append", [*EXISTING_ROWS, (1, "a")]),
        ("replace", [(1, "a")]),
    ],
)
def test_write_modes(spark, warehouse, mode, expected):
    warehouse.write("t", table(spark, EXISTING_ROWS), mode)
    warehouse.write("t", table(spark, [(1, "a")]), mode)
    assert_rows(warehouse.read("t"), expected)
    assert warehouse.names() == ["t"]


def test_default_write_mode_rejects_existing_table(spark, warehouse):
    warehouse.write("t", table(spark, EXISTING_ROWS))
    with pytest.raises(TableExistsError):
        warehouse.write("t", table(spark, []))
    assert_rows(warehouse.read("t"), EXISTING_ROWS)


def test_append_fills_missing_columns_with_null_and_rejects_unknown_columns(
    spark, warehouse
):
    warehouse.write("t", table(spark, EXISTING_ROWS))
    warehouse.append("t", create_small_frame(spark, [("z",)], "part string"))
    with pytest.raises(ValueError, match="no column extra"):
        warehouse.append("t", table(spark, EXISTING_ROWS).withColumn("extra", F.lit(1)))
    assert_rows(warehouse.read("t"), [*EXISTING_ROWS, (None, "z")])


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_write_failing_in_last_task_leaves_table_unchanged(spark, warehouse, mode):
    warehouse.write("t", table(spark, EXISTING_ROWS))
    value = (
        F.when(F.col("id") < 99, F.col("id"))
        .otherwise(F.raise_error("bad row"))
        .cast("int")
    )
    failing_df = spark.range(100, numPartitions=20).select(
        value.alias("value"), F.lit("x").alias("part")
    )
    with pytest.raises(PySparkException, match="bad row"):
        warehouse.write("t", failing_df, mode)
    assert_rows(warehouse.read("t"), EXISTING_ROWS)
    assert warehouse.names() == ["t"]


def test_replace_updates_rows_and_metadata_atomically_at_every_crash_point(
    spark, warehouse
):
    seen_versions = set()
    for crash_step in count():
        warehouse.replace("t", table(spark, EXISTING_ROWS), {"version": 0})
        try:
            make_crashing_warehouse(warehouse, crash_step).replace(
                "t", warehouse.read("t").filter("value > 1"), {"version": 1}
            )
            break
        except Crash:
            warehouse.recover("t")
        version = warehouse.notes("t")["version"]
        seen_versions.add(version)
        assert_rows(warehouse.read("t"), EXISTING_ROWS[version:])
        assert warehouse.names() == ["t"]
    assert seen_versions == {0, 1}


def test_replace_partitions_is_atomic_at_every_crash_point(spark, warehouse):
    rows_by_version = [EXISTING_ROWS, [(1, "d"), (3, "c"), (9, "b")]]
    seen_versions = set()
    for crash_step in count():
        warehouse.replace_partitions(
            "t", table(spark, EXISTING_ROWS), "part", ["d"], {"version": 0}
        )
        replacement_df = (
            warehouse.read("t")
            .filter("part = 'a'")
            .withColumn("part", F.lit("d"))
            .union(table(spark, [(9, "b")]))
        )
        try:
            make_crashing_warehouse(warehouse, crash_step).replace_partitions(
                "t", replacement_df, "part", ["a", "b"], {"version": 1}
            )
            break
        except Crash:
            warehouse.recover("t")
        seen_versions.add(warehouse.notes("t")["version"])
        assert_rows(
            warehouse.read("t"), rows_by_version[warehouse.notes("t")["version"]]
        )
        assert warehouse.names() == ["t"]
    assert seen_versions == {0, 1}


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    warehouse.replace_partitions(
        "t", table(spark, EXISTING_ROWS), "part", [], {"version": 0}
    )
    files_before = list_data_files(warehouse, "t", "part=c")
    warehouse.replace_partitions(
        "t", table(spark, [(9, "b")]), "part", ["b"], {"version": 1}
    )
    assert files_before and list_data_files(warehouse, "t", "part=c") == files_before


def test_replace_partitions_rejects_table_created_by_plain_write(spark, warehouse):
    warehouse.write("t", table(spark, EXISTING_ROWS))
    with pytest.raises(ValueError, match="not created"):
        warehouse.replace_partitions(
            "t", table(spark, []), "part", ["a"], {"version": 1}
        )
    assert_rows(warehouse.read("t"), EXISTING_ROWS)


def test_put_batch_retry_overwrites_only_that_batch(spark, warehouse):
    for batch_id, rows in [
        (0, EXISTING_ROWS[:2]),
        (1, EXISTING_ROWS),
        (1, EXISTING_ROWS[2:]),
        (2, []),
    ]:
        warehouse.put_batch("t", table(spark, rows), batch_id)
    assert_rows(warehouse.read("t").select("value", "batch"), [(1, 0), (2, 0), (3, 1)])


def test_published_files_are_retained_and_only_replaced_files_are_listed_as_unused(
    spark, warehouse
):
    warehouse.write("whole", table(spark, EXISTING_ROWS))
    original_df = warehouse.read("whole")
    warehouse.write("whole", table(spark, EXISTING_ROWS[:1]), "replace")
    warehouse.create("empty", original_df.schema)
    for rows in (EXISTING_ROWS, [(8, "a"), (9, "b")], [(7, "a")], [(6, "a")]):
        warehouse.replace_partitions("parts", table(spark, rows), "part", [])
    assert_rows(original_df, EXISTING_ROWS)

    unused_folders = [to_local_path(folder) for folder in warehouse.unused_folders()]
    referenced_files = {
        to_local_path(file)
        for name in warehouse.names()
        for file in warehouse.read(name).inputFiles()
    }
    all_files = set(to_local_path(warehouse.location).rglob("*.parquet"))
    assert {
        file for folder in unused_folders for file in folder.rglob("*.parquet")
    } == all_files - referenced_files
    assert len(unused_folders) == 5
    assert (
        Warehouse.open(
            spark, unique_name("neighbour"), warehouse.location
        ).unused_folders()
        == []
    )


def test_staged_files_are_removed_only_by_the_run_that_wrote_them(spark, warehouse):
    for writer, expected_unused_count in (
        (warehouse, 0),
        (Warehouse.open(spark, warehouse.database), 1),
    ):
        writer.stage("t", table(spark, EXISTING_ROWS))
        warehouse.recover("t")
        assert (warehouse.names(), len(warehouse.unused_folders())) == (
            [],
            expected_unused_count,
        )


def test_replace_keeps_managed_table_as_backup(spark, warehouse):
    table(spark, EXISTING_ROWS).write.saveAsTable(f"{warehouse.database}.t")
    warehouse.replace("t", warehouse.read("t").filter("value = 1"))
    current_table, backup_table = warehouse.names()
    assert_rows(warehouse.read(current_table), EXISTING_ROWS[:1])
    assert_rows(warehouse.read(backup_table), EXISTING_ROWS)


def test_attached_files_are_never_modified(spark, warehouse, tmp_path):
    source_dir = tmp_path / "source"
    table(spark, EXISTING_ROWS).write.parquet(str(source_dir))
    contents_before = {path: path.read_bytes() for path in source_dir.iterdir()}
    for name, mode in (("grown", "append"), ("replaced", "replace")):
        warehouse.attach(name, str(source_dir), table(spark, []).schema)
        warehouse.write(name, table(spark, [(9, "z")]), mode)
    assert (
        len(collect_rows(warehouse.read("grown"))),
        len(collect_rows(warehouse.read("replaced"))),
    ) == (4, 1)
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == contents_before


def test_paths_are_not_globbed_and_resolve_against_working_directory(spark, tmp_path):
    # Nest deeply so that the relative path cannot accidentally resolve to the same location from another base.
    warehouse_dir = tmp_path.joinpath(*["deep"] * len(Path.cwd().parts))
    warehouse = Warehouse.open(
        spark, unique_name("test"), os.path.relpath(warehouse_dir)
    )
    assert to_local_path(warehouse.location) == warehouse_dir

    df = table(spark, EXISTING_ROWS)
    df.write.parquet(str(tmp_path / "source[1]"))
    df.limit(1).write.parquet(str(tmp_path / "source1"))
    warehouse.attach("t", os.path.relpath(tmp_path / "source[1]"), df.schema)
    assert_rows(warehouse.read("t"), EXISTING_ROWS)
    with pytest.raises(FileNotFoundError):
        warehouse.attach("other", str(tmp_path / "missing"), df.schema)


def test_column_names_can_contain_special_characters(spark, warehouse):
    warehouse.write(
        "t",
        spark.range(1).select(
            F.struct(F.col("id").alias("utm-source")).alias("click id")
        ),
    )
    assert collect_rows(warehouse.read("t")) == [({"utm-source": 0},)]


def test_table_metadata_round_trips_arbitrary_text(spark, warehouse):
    metadata = {
        "files": [
            "it's",
            'a "b"',
            "back\\slash",
            "${spark.app.name}",
            "表示\n",
            "secret_token.csv",
        ],
        "none": None,
    }
    warehouse.replace("t", table(spark, []), metadata)
    assert warehouse.notes("t") == metadata


@pytest.mark.parametrize(
    "name", ["", "1st", "Upper", "a b", "t`; DROP TABLE x", "other.t"]
)
def test_invalid_identifiers_are_rejected(spark, warehouse, name):
    with pytest.raises(ValueError, match="not a valid"):
        warehouse.exists(name)
    with pytest.raises(ValueError, match="not a valid"):
        Warehouse.open(spark, name)


def test_scratch_warehouses_get_unique_locations_in_shared_folder(spark):
    first = Warehouse.scratch(spark)
    second = Warehouse.scratch(spark)
    assert first.location != second.location
    assert to_local_path(first.location).parent == to_local_path(shared_folder(spark))
