"""Tests for event deduplication and the underlying gaps-and-islands logic."""

from __future__ import annotations

from datetime import timedelta

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.snapshots import make_edge_case_events
from tests.support import (
    LARGE_SCALE_CONF,
    SMALL_SORT_CONF,
    assert_rows,
    timestamp_at,
    event,
    make_events_df,
    get_final_plan,
    make_event_log_df,
    get_max_task_rows,
    sum_plan_metric,
    settings,
)
from tillroll.operators.repeats import (
    as_bursts,
    burst_events,
    drop_repeats,
    merge_bursts,
)
from tillroll.operators.runs import merge_spans
from tillroll.runtime import create_small_frame

KEPT, DROPPED = True, False
GOLDEN_CASES = [
    (event(0), KEPT),
    (event(0), DROPPED),
    (event(1), DROPPED),
    (event(2), DROPPED),
    (event(3.000001), KEPT),
    (event(3.5, price="0.10"), DROPPED),
    (event(0, kind="cart"), KEPT),
    (event(0, kind="View"), KEPT),
    (event(0, product=11), KEPT),
    (event(0, session="b"), KEPT),
    (event(0, user=2), KEPT),
    (event(0, None, None, None, None, None), KEPT),
    (event(0.5, None, None, None, None, None), DROPPED),
    (event(None), KEPT),
    (event(None), KEPT),
    (event(60, user=4), DROPPED),
    (event(59, user=4), KEPT),
    (event(0, user=5, price=None), DROPPED),
    (event(0, user=5, price="2.00"), DROPPED),
    (event(0, user=5, price="-3.00"), KEPT),
]

# Timestamps on both sides of a block boundary, spaced to produce gaps of just under, exactly and just over one second.
times = st.none() | st.builds(
    lambda half_seconds, jitter: half_seconds / 2 + jitter,
    st.integers(114, 126),
    st.sampled_from([0, 1e-6]),
)
events = st.lists(
    st.builds(
        event,
        times,
        price=st.sampled_from(["1.00", "2.00", None]),
        user=st.sampled_from([1, None]),
    ),
    max_size=14,
)
hypothesis_settings = hypothesis.settings(
    max_examples=25, deadline=None, derandomize=True, database=None
)


def test_deduplication_matches_golden_cases(spark):
    df = make_events_df(spark, [row for row, _ in GOLDEN_CASES])
    assert_rows(drop_repeats(df), [row for row, is_kept in GOLDEN_CASES if is_kept])


@hypothesis_settings
@hypothesis.given(events)
def test_deduplication_matches_brute_force_and_is_idempotent(spark, rows):
    deduplicated_df = drop_repeats(make_events_df(spark, rows))
    assert_rows(deduplicated_df, brute_force.deduplicate_events(rows))
    assert_rows(drop_repeats(deduplicated_df), brute_force.deduplicate_events(rows))


@hypothesis_settings
@hypothesis.given(events, events)
def test_incremental_burst_merge_matches_full_deduplication(
    spark, first_batch, second_batch
):
    existing_df = merge_bursts(as_bursts(make_events_df(spark, first_batch)))
    merged_df = merge_bursts(
        existing_df.unionByName(as_bursts(make_events_df(spark, second_batch)))
    )
    assert_rows(
        merged_df.drop("repeated_until"),
        brute_force.deduplicate_events(first_batch + second_batch),
    )


def test_burst_spanning_multiple_blocks_keeps_only_first_event(spark, any_scale):
    rows = [event(second) for second in range(400)]
    assert_rows(drop_repeats(make_events_df(spark, rows)), rows[:1])
    burst_events_df = burst_events(make_event_log_df(spark, rows))
    assert_rows(
        burst_events_df.select("kept_seq", "start_time", "end_time", "row_count"),
        [(10, timestamp_at(0), timestamp_at(399), 400)] * 400,
    )


def test_deduplication_handles_pre_epoch_timestamps(spark):
    epoch = -timestamp_at(0).timestamp()
    rows = [event(epoch + offset) for offset in (-61, -60, -58.5, -1, 0, 1)]
    assert_rows(drop_repeats(make_events_df(spark, rows)), [rows[0], rows[2], rows[3]])


def test_deduplication_preserves_non_key_columns_of_retained_row(spark):
    rows = [
        ("k", timestamp_at(0), 9, "late"),
        ("k", timestamp_at(0), 3, "first"),
        ("k", timestamp_at(5), 1, "next"),
    ]
    df = create_small_frame(
        spark, rows, "key string, seen timestamp, rank int, note string"
    )
    deduplicated_df = drop_repeats(
        df, ["key"], "seen", timedelta(seconds=5), tie_break=["rank"]
    )
    assert_rows(deduplicated_df, [("k", timestamp_at(0), 3, "first")])


def test_gap_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        drop_repeats(make_events_df(spark, []), gap=timedelta(0))


def test_merges_nested_spans_and_counts_each_once(spark):
    spans = [(0, 500), (130, 131), (501, 501), (502.000001, 503), (-200, -1)]
    rows = [(None, timestamp_at(start), timestamp_at(end), 1) for start, end in spans]
    df = create_small_frame(
        spark, rows, "key int, start_time timestamp, end_time timestamp, n long"
    )
    merged_df = merge_spans(df, ["key"], timedelta(seconds=1), {"n": F.sum})
    assert_rows(
        merged_df,
        [
            (None, timestamp_at(-200), timestamp_at(501), 4),
            (None, timestamp_at(502.000001), timestamp_at(503), 1),
        ],
    )


def test_deduplication_uses_single_shuffle_partitioned_by_time_block(spark):
    plan = get_final_plan(drop_repeats(make_events_df(spark, [event(0), event(100)])))
    (exchange,) = (line for line in plan.splitlines() if "Exchange" in line)
    assert "_block" in exchange
    assert "partial_min" in plan


def test_merge_bursts_sorts_only_after_single_shuffle(spark):
    post_shuffle_plan, pre_shuffle_plan = get_final_plan(
        merge_bursts(as_bursts(make_events_df(spark, [event(0), event(100)])))
    ).split("Exchange")
    assert "Sort" in post_shuffle_plan
    assert "Sort" not in pre_shuffle_plan


@pytest.mark.parametrize("users", [2_000, 8_000])
def test_merge_bursts_bounds_rows_per_task_as_input_grows(spark, users):
    rows = [event(0, user=user) for user in range(users)]
    with settings(spark, SMALL_SORT_CONF):
        merged_df = merge_bursts(as_bursts(make_events_df(spark, rows))).drop(
            "repeated_until"
        )
        assert get_max_task_rows(merged_df) <= 400
        assert_rows(merged_df, rows)


def test_merge_bursts_preaggregates_hot_key_duplicates_before_shuffle(spark):
    rows = [
        event(59, user=None, session=None),
        event(60, user=None, session=None),
    ] * 1_000 + make_edge_case_events(300, seed=3)
    with settings(spark, LARGE_SCALE_CONF):
        merged_df = merge_bursts(as_bursts(make_events_df(spark, rows))).drop(
            "repeated_until"
        )
        assert (
            0 < sum_plan_metric(merged_df, "Exchange", "shuffleRecordsWritten") <= 300
        )
        assert_rows(merged_df, brute_force.deduplicate_events(rows))
