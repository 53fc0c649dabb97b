"""Test audit results on synthetic event logs, along with table scan counts and predicate pushdown."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows,
    event,
    make_events_df,
    get_table_scans,
    settings,
)
from tillroll.audits import queries
from tillroll.audits.deliveries import count_redelivered_rows
from tillroll.audits.events import find_volume_anomalies
from tillroll.operators.queries import analysis_ready_events

SECONDS_PER_DAY = 86_400


def day(offset):
    return date(2024, 10, 31) + timedelta(days=offset)


@pytest.mark.parametrize(
    ("misdated", "its_own"),
    [([], []), ([-400], []), ([-4], [(day(-4), 1, 40.0, "low")])],
)
def test_flags_outages_and_duplicate_loads_but_not_level_shifts(
    spark, misdated, its_own
):
    volumes = {
        offset: (40 if offset < 70 else 10) * (3 if offset % 7 == 2 else 1)
        for offset in range(120)
    }
    volumes |= {20: 0, 21: 0, 40: 80, 90: 0, 97: 20, 118: 0} | dict.fromkeys(
        misdated, 1
    )
    events = [
        event(None),
        *(
            event(offset * SECONDS_PER_DAY)
            for offset, volume in volumes.items()
            for _ in range(volume)
        ),
    ]
    outages = [
        (day(offset), 0, baseline, "low")
        for offset, baseline in {20: 40.0, 21: 40.0, 90: 10.0, 118: 10.0}.items()
    ]
    duplicate_loads = [(day(40), 80, 40.0, "high"), (day(97), 20, 10.0, "high")]
    assert_rows(
        find_volume_anomalies(make_events_df(spark, events)),
        outages + duplicate_loads + its_own,
    )


def test_counts_redelivered_rows_across_sparse_dates_and_reports_empty_table(spark):
    history = [event(None), *(event(n**2 * SECONDS_PER_DAY) for n in range(30))]
    tables = {
        "again": make_events_df(spark, [*history, event(5)]),
        "empty": make_events_df(spark, []),
    }
    report_df = count_redelivered_rows(make_events_df(spark, history * 2), tables)
    assert_rows(report_df, [("again", 32, 31, 31 / 32), ("empty", 0, 0, None)])


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (analysis_ready_events, 3),
        (queries.warehouse_reconciliation, 2),
        (queries.redelivered_rows, 1),
    ],
)
def test_event_log_scan_count_with_zero_broadcast_threshold(
    spark, odd_snapshot, query, scans
):
    with settings(spark, LARGE_SCALE_CONF):
        assert len(get_table_scans(query(spark, odd_snapshot), "shop_events")) == scans


def test_redelivery_date_filter_is_pushed_down_to_event_log_scan(spark, odd_snapshot):
    (scan,) = get_table_scans(
        queries.redelivered_rows(spark, odd_snapshot), "shop_events"
    )
    assert "GreaterThanOrEqual(event_time" in scan.partition("PushedFilters")[2]
