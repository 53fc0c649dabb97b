"""Tests for table maintenance jobs: reruns, crash recovery and preservation of unaffected data."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import brute_force
from tests.faults import Crash, make_crashing_warehouse
from tests.snapshots import make_edge_case_events, make_edge_case_records
from tests.support import (
    assert_rows,
    make_catalog_df,
    list_data_files,
    event,
    make_events_df,
    make_event_log_df,
    add_sequence_numbers,
    collect_rows,
)
from tillroll import Warehouse, schemas
from tillroll.plans import build, export, maintenance, merging, restating
from tillroll.plans.drills import run_until_crash
from tillroll.sources.names import is_monthly_table

RECORDS = [(10, None, None, "zed"), (10, 5, "a.b", None), (10, 5, "a.b", None)]
OCTOBER = [event(58), event(59), event(None)]
NOVEMBER = [event(60), event(None)]


@pytest.fixture
def loaded(spark, warehouse):
    warehouse.write("items", make_catalog_df(spark, RECORDS))
    warehouse.write("data_2024_oct", make_events_df(spark, OCTOBER))
    return warehouse


def read_event_columns(warehouse, table="customers"):
    return warehouse.read(table).select(*schemas.EVENT_COLUMNS)


def test_recognizes_monthly_table_names():
    assert all(map(is_monthly_table, ["data_2022_oct", "data_202x_123"]))
    other_names = [
        "data_2019_oct",
        "data_2022_sept",
        "data_2022_10",
        "dataX2022Xoct",
        "xdata_2022_oct",
        "customers",
    ]
    assert not any(map(is_monthly_table, other_names))


def test_consolidate_without_sources_creates_empty_table(warehouse):
    assert maintenance.consolidate(warehouse) == []
    assert (
        warehouse.read("customers").schema,
        warehouse.read("customers").count(),
    ) == (schemas.EVENTS, 0)


def test_consolidate_appends_on_rerun_unless_overwrite_is_set(spark, loaded):
    spark.sql(
        f"CREATE VIEW {loaded.database}.data_2024_vue AS SELECT * FROM {loaded.database}.data_2024_oct"
    )
    for expected_copies, overwrite in [(2, False), (4, False), (2, True)]:
        assert maintenance.consolidate(loaded, overwrite=overwrite) == [
            "data_2024_oct",
            "data_2024_vue",
        ]
        assert_rows(loaded.read("customers"), OCTOBER * expected_copies)


def test_consolidate_excludes_target_from_sources(loaded):
    for _ in range(2):
        maintenance.consolidate(loaded, "data_2024_all")
    assert_rows(loaded.read("data_2024_all"), OCTOBER * 2)


def test_enrich_cleans_up_after_crash_and_leaves_catalog_unchanged(loaded):
    maintenance.consolidate(loaded)
    assert run_until_crash(maintenance.enrich_table, loaded, publications=0)
    assert len(loaded.names()) == 4
    assert_rows(loaded.read("customers"), OCTOBER)
    for _ in range(2):
        maintenance.enrich_table(loaded)
        assert_rows(
            loaded.read("customers"), brute_force.enrich_events(OCTOBER, RECORDS)
        )
    assert loaded.names() == ["customers", "data_2024_oct", "items"]
    assert_rows(loaded.read("items"), add_sequence_numbers(RECORDS))


def test_add_months_ignores_previously_dropped_duplicates_and_is_idempotent(
    spark, loaded
):
    build.build_in_stages(loaded)
    loaded.write("data_2024_nov", make_events_df(spark, NOVEMBER))
    assert [maintenance.add_months(loaded) for _ in range(2)] == [["data_2024_nov"], []]
    expected_events = [event(58), event(60), event(None), event(None)]
    assert_rows(
        loaded.read("customers"), brute_force.enrich_events(expected_events, RECORDS)
    )


def test_add_months_loads_previously_empty_month_and_rejects_modified_month(
    spark, loaded
):
    loaded.create("data_2024_nov", schemas.EVENTS)
    build.build_in_stages(loaded)
    loaded.append("data_2024_nov", make_events_df(spark, NOVEMBER))
    assert maintenance.add_months(loaded) == ["data_2024_nov"]
    loaded.append("data_2024_nov", make_events_df(spark, [event(500)]))
    with pytest.raises(maintenance.NeedsRebuild, match="data_2024_nov"):
        maintenance.add_months(loaded)
    build.build_in_stages(loaded)
    assert_rows(
        read_event_columns(loaded),
        brute_force.deduplicate_events([*OCTOBER, *NOVEMBER, event(500)]),
    )


def test_add_months_requires_rebuild_after_interrupted_consolidation(loaded):
    loaded.create("customers", schemas.EVENTS)
    for crash_step in count():
        with pytest.raises(Crash):
            maintenance.consolidate(make_crashing_warehouse(loaded, crash_step))
        if loaded.read("customers").count():
            break
    with pytest.raises(maintenance.NeedsRebuild, match="stopped"):
        maintenance.add_months(loaded)


def test_merge_rejects_table_without_merge_history(spark, loaded):
    with pytest.raises(ValueError, match="as merging left it"):
        merging.merge_events(
            loaded, "data_2024_oct", make_events_df(spark, NOVEMBER), "november"
        )


def test_resumed_build_runs_only_remaining_stages(spark, loaded):
    assert run_until_crash(build.build_in_stages, loaded, publications=2)
    assert_rows(loaded.read("customers"), brute_force.deduplicate_events(OCTOBER))
    assert [build.build_in_stages(loaded) for _ in range(2)] == [["enrich"], []]
    loaded.write("data_2024_nov", make_events_df(spark, NOVEMBER))
    assert build.build_in_stages(loaded) == ["combine", "clean", "enrich"]
    assert_rows(
        read_event_columns(loaded), brute_force.deduplicate_events(OCTOBER + NOVEMBER)
    )


def test_new_run_publishes_files_staged_by_crashed_build(spark, loaded):
    assert run_until_crash(build.build_in_stages, loaded, publications=2)
    (staging_table,) = (name for name in loaded.names() if name[0].isdigit())
    staged_files = set(loaded.read(staging_table).inputFiles())
    build.build_in_stages(Warehouse.open(spark, loaded.database))
    assert set(loaded.read("customers").inputFiles()) == staged_files
    assert loaded.names() == ["customers", "data_2024_oct", "items"]


def test_detects_month_and_catalog_changes_with_unchanged_row_counts(spark, loaded):
    build.build_in_stages(loaded)
    corrected_events = [row._replace(price=Decimal(9)) for row in OCTOBER]
    records = [(10, 1, "new", "new")]
    loaded.write("data_2024_oct", make_events_df(spark, corrected_events), "replace")
    with pytest.raises(maintenance.NeedsRebuild, match="data_2024_oct"):
        maintenance.add_months(loaded)
    assert build.build_in_stages(loaded) == ["combine", "clean", "enrich"]
    loaded.write("items", make_catalog_df(spark, records * len(RECORDS)), "replace")
    assert build.build_in_stages(loaded) == ["enrich"]
    assert_rows(
        loaded.read("customers"),
        brute_force.enrich_events(
            brute_force.deduplicate_events(corrected_events), records
        ),
    )


def test_restatement_updates_adjacent_month_like_full_rebuild_despite_crashes(
    spark, loaded
):
    december_start = 60 + 30 * 86_400
    other_month_events = [
        event(59.5),
        event(None),
        *(
            event(december_start + offset, user=user)
            for user in (1, 2)
            for offset in (0, 1, 2)
        ),
    ]
    restated_events = [event(60.5), event(december_start - 1, user=2)]
    out_of_range_events = [event(None), event(59.999999), event(december_start)]
    restating.MonthlyLog(loaded).start(
        make_events_df(
            spark, [*other_month_events, event(99), event(december_start - 1)]
        )
    )
    october_files = list_data_files(loaded, "customers", "month=2024-10-01")
    delivery_df = make_events_df(spark, restated_events + out_of_range_events)
    for crash_step in count(0, 3):
        try:
            restating.MonthlyLog(make_crashing_warehouse(loaded, crash_step)).restate(
                date(2024, 11, 9), delivery_df
            )
            break
        except Crash:
            continue
    expected = brute_force.enrich_events(
        brute_force.deduplicate_events(other_month_events + restated_events), RECORDS
    )
    assert_rows(loaded.read("customers").drop("month"), expected)
    assert_rows(
        read_event_columns(loaded, "raw_events"), other_month_events + restated_events
    )
    assert_rows(read_event_columns(loaded, "raw_events_set_aside"), out_of_range_events)
    assert (
        october_files
        and list_data_files(loaded, "customers", "month=2024-10-01") == october_files
    )


def test_csv_export_is_replaced_atomically(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    header = ",".join(schemas.EVENT_COLUMNS) + "\n"
    edge_case_events = [
        event(0.25, 'a "b",\r\nc', price="-0.5", session=""),
        event(None, " x\\", None, None),
    ]
    export.export_csv(make_events_df(spark, OCTOBER), export_dir)
    export.export_csv(make_events_df(spark, edge_case_events), export_dir)
    with pytest.raises(PySparkException, match="bad row"):
        export.export_csv(
            spark.range(9).select(
                F.when(F.col("id") == 8, F.raise_error("bad row")).alias("x")
            ),
            export_dir,
        )
    assert_rows(
        export.read_exported_records(spark, export_dir),
        [
            ('2024-10-31 23:59:00.250000 UTC,"a ""b"",\r\nc",10,-0.50,1,""',),
            (", x\\,,,1,a",),
        ],
    )
    assert all(
        file.read_text().startswith(header)
        for file in (tmp_path / "export" / "current").glob("part-*")
    )


def test_build_resumed_after_crash_matches_uninterrupted_build(loaded):
    for step in count(3, 2):
        try:
            build.build_in_stages(make_crashing_warehouse(loaded, step), f"t{step}")
            break
        except Crash:
            build.build_in_stages(loaded, f"t{step}")
        assert_rows(
            loaded.read(f"t{step}"),
            brute_force.enrich_events(brute_force.deduplicate_events(OCTOBER), RECORDS),
        )
    assert step > 15
    assert all(name[0].isalpha() for name in loaded.names())


def test_purge_removes_only_high_activity_browse_only_users(
    spark, warehouse, any_scale
):
    crawler_events = [event(None, None, user=1)] * 99 + [event(0, "Cart", user=1)]
    shopper_events = [event(0, user=3)] * 150 + [event(0, "cart", user=3)]
    retained_events = (
        [event(0, user=2)] * 99 + shopper_events + [event(0, user=None)] * 150
    )
    warehouse.write(
        "customers", make_events_df(spark, crawler_events + retained_events)
    )
    for _ in range(2):
        maintenance.purge_users(warehouse)
        assert_rows(warehouse.read("customers"), retained_events)


@pytest.mark.parametrize(
    ("stored", "late", "inserted", "deleted"),
    [
        pytest.param([0, 1], [2], [], [], id="repeats a dropped row"),
        pytest.param(
            [60], [59.5], [59.5], [60], id="displaces the only row of the next day"
        ),
        pytest.param([59, 61], [60], [], [61], id="bridges two bursts at midnight"),
        pytest.param(
            range(0, 70),
            [-1],
            [-1],
            [0],
            id="precedes a burst that ends on the next day",
        ),
        pytest.param([None], [None, None], [None, None], [], id="has no time"),
    ],
)
def test_merge_late_event(spark, warehouse, stored, late, inserted, deleted):
    merging.merge_events(
        warehouse, "customers", make_events_df(spark, map(event, stored)), "first"
    )
    merge_results = [
        merging.merge_events(
            warehouse,
            "customers",
            make_events_df(spark, map(event, late)),
            "late",
            "changes",
        )
        for _ in range(2)
    ]
    assert merge_results == [True, False]
    assert_rows(
        read_event_columns(warehouse),
        brute_force.deduplicate_events([event(second) for second in [*stored, *late]]),
    )
    expected_changes = [("insert", *event(second)) for second in inserted] + [
        ("delete", *event(second)) for second in deleted
    ]
    assert_rows(warehouse.read("changes").drop("batch"), expected_changes)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_merges_in_any_order_match_full_deduplication_and_change_log_reconciles(
    spark, warehouse, order
):
    batches = [
        [
            row._replace(user_id=1, user_session="a")
            for row in make_edge_case_events(150, seed)
        ]
        for seed in range(3)
    ]
    for index in order:
        merging.merge_events(
            warehouse,
            "customers",
            make_events_df(spark, batches[index]),
            str(index),
            "changes",
        )
    expected = brute_force.deduplicate_events([row for rows in batches for row in rows])
    assert_rows(read_event_columns(warehouse), expected)
    inserts, deletes = (
        Counter(
            collect_rows(
                warehouse.read("changes")
                .filter(f"change = '{change}'")
                .select(*schemas.EVENT_COLUMNS)
            )
        )
        for change in ("insert", "delete")
    )
    assert deletes and inserts - deletes == Counter(expected)


def test_merge_does_not_rewrite_unaffected_day_partitions(spark, warehouse):
    seconds_per_day = 86_400
    merging.merge_events(
        warehouse,
        "customers",
        make_events_df(
            spark, map(event, [0, 2 * seconds_per_day, 4 * seconds_per_day])
        ),
        "first",
    )
    files_before = list_data_files(warehouse, "customers", "end_day=2024-11-02")
    merging.merge_events(
        warehouse,
        "customers",
        make_events_df(spark, [event(1), event(4 * seconds_per_day + 5)]),
        "second",
    )
    assert (
        files_before
        and list_data_files(warehouse, "customers", "end_day=2024-11-02")
        == files_before
    )


def test_upsert_matches_full_recompute_and_is_idempotent(spark, warehouse):
    initial_records = make_edge_case_records(60, seed=0)
    updates = make_edge_case_records(60, seed=5)
    expected = [
        (product, *attributes)
        for product, attributes in brute_force.get_best_attributes(
            initial_records + updates
        ).items()
    ]
    merging.upsert_best_products(
        warehouse, "products", make_catalog_df(spark, initial_records)
    )
    for expected_actions in ({"inserted", "replaced", "kept"}, {"kept"}):
        merging.upsert_best_products(
            warehouse, "products", make_catalog_df(spark, updates)
        )
        assert_rows(warehouse.read("products").drop("score", "action"), expected)
        assert {
            row[-1] for row in collect_rows(warehouse.read("products"))
        } == expected_actions


def test_append_by_month_adds_late_rows_without_rewriting_other_partitions(
    spark, warehouse
):
    merging.append_by_month(
        warehouse,
        "history",
        make_events_df(spark, [event(59.999999), event(60), event(None)]),
    )
    november_files = list_data_files(warehouse, "history", "event_month=2024-11-01")
    merging.append_by_month(
        warehouse, "history", make_events_df(spark, [event(0, price=None), event(None)])
    )
    assert (
        november_files
        and list_data_files(warehouse, "history", "event_month=2024-11-01")
        == november_files
    )
    assert_rows(
        merging.month_totals(warehouse.read("history")),
        [(date(2024, 10, 1), 2, 1), (date(2024, 11, 1), 1, 1), (None, 2, 2)],
    )


def test_clean_table_preserves_monthly_partitioning(spark, warehouse):
    merging.append_by_month(
        warehouse, "history", make_events_df(spark, OCTOBER + NOVEMBER)
    )
    maintenance.clean_table(warehouse, "history")
    merging.append_by_month(warehouse, "history", make_events_df(spark, [event(99)]))
    assert_rows(
        read_event_columns(warehouse, "history"),
        [event(58), event(99), event(None), event(None)],
    )
    assert list_data_files(warehouse, "history", "event_month=2024-10-01")


def test_exported_pages_are_filled_in_load_order_and_independently_readable(
    spark, tmp_path, any_scale
):
    events = [event(-n, product=10 + n % 2) for n in range(7)]
    export_dir = str(tmp_path / "pages")
    export.export_pages(
        make_event_log_df(spark, events),
        make_catalog_df(spark, [(10, None, None, "")]),
        export_dir,
        page_rows=3,
    )
    assert_rows(
        export.page_manifest(export.read_pages(spark, export_dir)),
        [
            (1, 10, 30, 3, 2, Decimal(3)),
            (2, 40, 60, 3, 1, Decimal(3)),
            (3, 70, 70, 1, 1, Decimal(1)),
        ],
    )
    assert_rows(
        export.read_pages(spark, export_dir, 2, 3).select("seq"), [(40,), (50,), (60,)]
    )
    (page_file,) = (tmp_path / "pages" / "page=2").glob("*.parquet")
    assert collect_rows(spark.read.parquet(str(page_file)).select("seq")) == [
        (40,),
        (50,),
        (60,),
    ]
