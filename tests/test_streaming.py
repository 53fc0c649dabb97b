"""Tests that streaming jobs produce the same tables regardless of batch boundaries or where a job fails."""

from __future__ import annotations

import os
import random
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.faults import Crash, make_crashing_warehouse
from tests.support import (
    SMALL_SORT_CONF,
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    make_catalog_df,
    event,
    get_final_plan,
    to_local_path,
    make_event_log_df,
    get_max_task_rows,
    add_sequence_numbers,
    sum_plan_metric,
    run_sql,
    settings,
)
from tillroll import Snapshot, schemas
from tillroll.plans.merging import merge_events
from tillroll.runtime import BROADCAST_BYTES, create_small_frame
from tillroll.sources.delivery import stream_lines
from tillroll.streaming import sql
from tillroll.streaming.behaviour import CartConversions, UserVisits
from tillroll.streaming.events import (
    OPEN_PARTITION,
    CleanAndEnrich,
    EnrichEvents,
    LoadEvents,
    RemoveRepeats,
)
from tillroll.streaming.summaries import BestProducts, SlidingActivity

SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class StreamingCase:
    job: Callable
    sql: str
    source: str = "shop_events"
    needs_catalog: bool = False
    in_order: bool = False

    def start(self, warehouse, snapshot, job_class=None):
        catalog_args = [snapshot.catalog] if self.needs_catalog else []
        return (job_class or self.job)(warehouse, "result", *catalog_args)

    def batches(self, snapshot, num_batches) -> list[pa.Table]:
        """Split the source rows into uneven batches, in random order unless the job requires ordered input."""
        rows, rng = pq.read_table(snapshot.path(self.source)), random.Random(
            num_batches
        )
        rows = (
            rows.sort_by("seq")
            if self.in_order
            else rows.take(rng.sample(range(len(rows)), len(rows)))
        )
        boundaries = [
            0,
            *sorted(rng.sample(range(len(rows)), num_batches - 1)),
            len(rows),
        ]
        return [
            rows.slice(start, stop - start)
            for start, stop in zip(boundaries, boundaries[1:])
        ]

    def check(self, warehouse, snapshot):
        columns = run_sql(self.sql, snapshot.folder).column_names
        assert_matches_sql(
            warehouse.read("result").select(*columns), self.sql, snapshot.folder
        )
        assert all(name[0].isalpha() for name in warehouse.names())


TABLE_STATE_CASES = [
    StreamingCase(LoadEvents, sql.STREAM_LOAD_EVENTS, source="event_lines"),
    StreamingCase(EnrichEvents, sql.STREAM_ENRICH_EVENTS, needs_catalog=True),
    StreamingCase(RemoveRepeats, sql.STREAM_REMOVE_REPEATS),
    StreamingCase(
        CleanAndEnrich, sql.STREAM_WAREHOUSE, needs_catalog=True, in_order=True
    ),
    StreamingCase(UserVisits, sql.STREAM_USER_VISITS),
    StreamingCase(CartConversions, sql.STREAM_CART_CONVERSIONS),
]
SPARK_STATE_CASES = [
    StreamingCase(BestProducts, sql.STREAM_BEST_PRODUCTS, source="product_catalog"),
    StreamingCase(SlidingActivity, sql.STREAM_SLIDING_ACTIVITY),
]


def job_name(case):
    return case.job.__name__


def write_input_batch(input_dir: Path, rows: pa.Table) -> None:
    input_dir.mkdir(exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    pq.write_table(rows, input_dir / f"{file_index}.parquet")
    os.utime(input_dir / f"{file_index}.parquet", (file_index + 1, file_index + 1))


@pytest.mark.parametrize("case", TABLE_STATE_CASES + SPARK_STATE_CASES, ids=job_name)
def test_stream_failing_after_batch_write_resumes_without_loss_or_duplicates(
    spark, warehouse, odd_snapshot, tmp_path, case
):
    class FailsAfterSecondBatch(case.job):
        def write_batch(self, batch, batch_id):
            super().write_batch(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped on purpose")

    snapshot = Snapshot(spark, odd_snapshot)
    input_dir = tmp_path / "inbox"
    *initial_batches, last_batch = case.batches(snapshot, 4)
    for rows in initial_batches:
        write_input_batch(input_dir, rows)
    schema = snapshot.read(case.source).schema
    stream_df = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        case.start(warehouse, snapshot, FailsAfterSecondBatch).catch_up(stream_df)

    write_input_batch(input_dir, last_batch.slice(0, 0))
    write_input_batch(input_dir, last_batch)
    case.start(warehouse, snapshot).catch_up(stream_df)
    case.check(warehouse, snapshot)


@pytest.mark.parametrize("case", TABLE_STATE_CASES, ids=job_name)
def test_batch_is_written_exactly_once_despite_crashes_at_successive_steps(
    spark, warehouse, odd_snapshot, case
):
    snapshot = Snapshot(spark, odd_snapshot)
    job = case.start(warehouse, snapshot)
    first_df, second_df = (
        job.transform(spark.createDataFrame(rows)) for rows in case.batches(snapshot, 2)
    )
    job.write_batch(first_df, 0)
    for crash_step in count():
        try:
            replace(
                job, warehouse=make_crashing_warehouse(warehouse, crash_step)
            ).write_batch(second_df, 1)
            break
        except Crash:
            continue
    job.write_batch(second_df, 1)
    case.check(warehouse, snapshot)


def test_invalid_lines_in_monthly_files_are_quarantined(spark, warehouse):
    # The malformed lines are synthetic.
    lines = [
        (1, "data_2024_oct.csv", ",,,,,"),
        (2, "data_2024_oct.csv", ",,,x,,"),
        (3, "notes.txt", "x"),
    ]
    job = LoadEvents(warehouse, "result")
    job.write_batch(
        job.transform(create_small_frame(spark, lines, schemas.RAW_LINES)), 0
    )
    assert_rows(warehouse.read("result_quarantine"), [(*lines[1], "price", 0)])
    assert_rows(
        warehouse.read("result").select("seq", "source_table"), [(1, "data_2024_oct")]
    )


def test_csv_files_are_loaded_incrementally(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for month, product in (("oct", 1), ("NOV", 2)):
        (input_dir / f"data_2024_{month}.csv").write_text(f"header\n,,{product},,,\n")
        loaded_df = LoadEvents(warehouse, "result").catch_up(
            stream_lines(spark, str(input_dir))
        )
    assert_rows(
        loaded_df.select("source_table", "product_id"),
        [("data_2024_oct", 1), ("data_2024_nov", 2)],
    )


def test_only_last_day_stays_open_and_older_arrivals_go_to_late_table(spark, warehouse):
    at_watermark = event(SECONDS_PER_DAY + 10)
    behind_watermark = event(SECONDS_PER_DAY + 9.999999)
    event_log = add_sequence_numbers(
        [
            event(0),
            event(SECONDS_PER_DAY + 11),
            event(2 * SECONDS_PER_DAY + 10),
            behind_watermark,
            at_watermark,
            event(None),
        ]
    )
    job = CleanAndEnrich(warehouse, "result", make_catalog_df(spark, []))
    for batch_id, row in enumerate(event_log):
        job.write_batch(create_small_frame(spark, [row], schemas.EVENT_LOG), batch_id)
    assert_rows(warehouse.read("result_late"), [(40, *behind_watermark, 3)])
    assert_rows(
        warehouse.read("result").select(*schemas.EVENT_COLUMNS, "settled_in"),
        [
            (*event(0), 1),
            (*at_watermark, OPEN_PARTITION),
            (*event(2 * SECONDS_PER_DAY + 10), OPEN_PARTITION),
            (*event(None), 5),
        ],
    )


def test_on_disk_state_is_bounded_to_about_one_day(spark, warehouse):
    job = CleanAndEnrich(warehouse, "result", make_catalog_df(spark, []))
    rows_per_day = 5
    for batch_id in range(20):
        job.write_batch(
            create_small_frame(
                spark,
                [(batch_id, *event(batch_id * SECONDS_PER_DAY / 4))],
                schemas.EVENT_LOG,
            ),
            batch_id,
        )
    state_files = to_local_path(warehouse.location).glob(
        f"*/settled_in={OPEN_PARTITION}/*.parquet"
    )
    assert (
        rows_per_day
        <= sum(pq.read_metadata(file).num_rows for file in state_files)
        <= 2 * rows_per_day
    )
    assert warehouse.read("result").count() == 20


def test_cart_conversions_spread_skewed_join_key_across_tasks(spark, warehouse):
    events = [event(100 + n, "cart") for n in range(600)] + [
        event(1_000 + n, "purchase") for n in range(600)
    ]
    job = CartConversions(warehouse, "result")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        job.write_batch(job.transform(make_event_log_df(spark, events)), 0)
    rows_per_file = [
        pq.read_metadata(to_local_path(file)).num_rows
        for file in warehouse.read("result").inputFiles()
    ]
    assert (
        sum(rows_per_file) == warehouse.read("result").distinct().count() == 600 * 600
    )
    assert max(rows_per_file) < 0.35 * sum(rows_per_file)


def test_out_of_order_batches_are_rejected(spark, warehouse):
    job = CleanAndEnrich(warehouse, "result", make_catalog_df(spark, []))
    job.write_batch(make_event_log_df(spark, [event(0), event(5)]), 0)
    with pytest.raises(ValueError, match="seq order"):
        job.write_batch(make_event_log_df(spark, [event(9)]), 1)


def test_late_event_merges_two_visits_across_midnight(spark, warehouse):
    job = UserVisits(warehouse, "result")
    for batch_id, rows in enumerate(
        [[event(-1_800, "purchase"), event(1_800)], [event(0, None)]]
    ):
        job.write_batch(job.transform(make_event_log_df(spark, rows)), batch_id)
    assert_rows(
        warehouse.read("result"),
        [(1, timestamp_at(-1_800), timestamp_at(1_800), 3, True, "2024-11-01")],
    )


def test_stream_can_write_to_table_populated_by_batch_merges(spark, warehouse):
    history_df = make_event_log_df(spark, [event(None, user=1), event(0)])
    merge_events(warehouse, "result", history_df, "history")
    RemoveRepeats(warehouse, "result").write_batch(
        make_event_log_df(spark, [event(None, user=2), event(1)]), 0
    )
    assert not merge_events(warehouse, "result", history_df, "history")
    result_df = warehouse.read("result").select(*schemas.EVENT_COLUMNS)
    assert_rows(result_df, [event(None, user=1), event(None, user=2), event(0)])


def test_jobs_in_same_warehouse_have_isolated_state(spark, warehouse):
    events_df = make_event_log_df(spark, [event(0, "cart"), event(7_000, "purchase")])
    for job in (
        CartConversions(warehouse, "hour"),
        CartConversions(warehouse, "day", timedelta(days=1)),
    ):
        job.write_batch(job.transform(events_df), 0)
    assert (warehouse.read("hour").count(), warehouse.read("day").count()) == (0, 1)


def test_batch_merges_with_deduplication_state_without_sort_before_shuffle(
    spark, warehouse
):
    job = RemoveRepeats(warehouse, "result")
    job.write_batch(make_event_log_df(spark, [event(0), event(2)]), 0)
    with patch.object(
        warehouse, "replace_partitions", wraps=warehouse.replace_partitions
    ) as write_spy:
        job.write_batch(make_event_log_df(spark, [event(1), event(100)]), 1)
    assert (
        "Sort" not in get_final_plan(write_spy.call_args.args[1]).split("Exchange")[-1]
    )
    assert_rows(
        warehouse.read("result").select(*schemas.EVENT_COLUMNS), [event(0), event(100)]
    )


@pytest.mark.parametrize("days", [1, 30])
def test_large_batch_write_has_bounded_task_size_and_file_count(spark, warehouse, days):
    first_batch = [
        event(user % days * SECONDS_PER_DAY + second, user=user)
        for user in range(1_500)
        for second in (0, 2)
    ]
    bridging_events = [
        event(user % days * SECONDS_PER_DAY + 1, user=user) for user in range(100)
    ]
    second_batch = [*bridging_events, event(None), event(None)]
    job = RemoveRepeats(warehouse, "result")
    with settings(spark, SMALL_SORT_CONF):
        for batch_id, rows in enumerate([first_batch, second_batch]):
            with patch.object(
                warehouse, "replace_partitions", wraps=warehouse.replace_partitions
            ) as write_spy:
                job.write_batch(make_event_log_df(spark, rows), batch_id)
            assert get_max_task_rows(write_spy.call_args.args[1]) <= 600
    assert len(warehouse.read("result").inputFiles()) <= days + max(
        16, spark.sparkContext.defaultParallelism
    )
    earlier_events = first_batch[::2]
    later_events = first_batch[1::2]
    expected = [
        *earlier_events,
        *later_events[len(bridging_events) :],
        event(None),
        event(None),
    ]
    assert_rows(warehouse.read("result").select(*schemas.EVENT_COLUMNS), expected)


def test_large_catalog_join_reshuffles_only_events_of_rare_products(spark, warehouse):
    events = [
        event(2 * n, product=product)
        for n, product in enumerate([1, 2, 3] * 20 + list(range(10, 40)))
    ]
    catalog_df = make_catalog_df(
        spark, [(product, product, "a.b", "zed") for product in range(100)]
    )
    with settings(spark, {BROADCAST_BYTES.key: "1000"}):
        with patch.object(
            warehouse, "replace_partitions", wraps=warehouse.replace_partitions
        ) as write_spy:
            CleanAndEnrich(warehouse, "result", catalog_df).write_batch(
                make_event_log_df(spark, events), 0
            )
        assert (
            sum_plan_metric(
                write_spy.call_args.args[1], "SortMergeJoin", "numOutputRows"
            )
            == 30
        )
    expected = [(*row, row.product_id, "a.b", "zed") for row in events]
    assert_rows(warehouse.read("result").select(*schemas.ENRICHED_COLUMNS), expected)
