"""Tests for selecting the best catalog record per product and enriching events with it."""

from __future__ import annotations

from tests import brute_force
from tests.snapshots import make_edge_case_events, make_edge_case_records
from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows,
    make_catalog_df,
    event,
    make_events_df,
    get_final_plan,
    sum_plan_metric,
    settings,
)
from tillroll import best_records, clean_and_enrich, enrich
from tillroll.runtime import BROADCAST_BYTES

RECORDS = [
    (10, 100, None, None),
    (10, 100, "a.b", "zed"),
    (10, 101, "a.c", "ace"),
    (11, 110, None, None),
    (11, None, None, "bee"),
    (12, None, None, None),
    (12, None, None, None),
    (13, 130, None, None),
    (13, 130, None, ""),
    (13, None, "d.e", None),
    (14, 2**53 + 1, None, None),
    (0, None, None, None),
    (None, 150, "f.g", "cee"),
]


def test_selects_earliest_most_complete_record_without_merging_fields(spark):
    assert_rows(
        best_records(make_catalog_df(spark, RECORDS).repartition(5)),
        [
            (10, 20, 100, "a.b", "zed", 3, 3),
            (11, 40, 110, None, None, 1, 2),
            (12, 60, None, None, None, 0, 2),
            (13, 90, 130, None, "", 2, 3),
            (14, 110, 2**53 + 1, None, None, 1, 1),
            (0, 120, None, None, None, 0, 1),
        ],
    )


def test_enrich_returns_exactly_one_row_per_event(spark, any_scale):
    events = [
        event(0, product=product)
        for product in (10, 10, 10, 11, 12, 13, 14, 0, 99, None, None)
    ]
    result = enrich(make_events_df(spark, events), make_catalog_df(spark, RECORDS))
    assert_rows(result, brute_force.enrich_events(events, RECORDS))


def test_enrich_overwrites_all_existing_product_attributes(spark):
    stale_df = enrich(
        make_events_df(spark, [event(0)]), make_catalog_df(spark, RECORDS)
    )
    assert_rows(
        enrich(stale_df, make_catalog_df(spark, [(10, None, "new", None)])),
        [(*event(0), None, "new", None)],
    )


def test_clean_and_enrich_matches_brute_force_on_edge_cases(spark, any_scale):
    events = make_edge_case_events(300, seed=3)
    records = make_edge_case_records(60, seed=3)
    result = clean_and_enrich(
        make_events_df(spark, events), make_catalog_df(spark, records)
    )
    assert_rows(
        result,
        brute_force.enrich_events(brute_force.deduplicate_events(events), records),
    )


def test_small_catalog_is_broadcast_without_shuffling_events(spark):
    plan = get_final_plan(
        enrich(make_events_df(spark, [event(0)]), make_catalog_df(spark, RECORDS))
    )
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_refresh_from_large_catalog_shuffles_only_events_of_rare_products(spark):
    events = [
        event(0, product=product)
        for product in [10, 11, 999, None] * 20 + list(range(20, 50))
    ]
    records = [(product, product, "new", None) for product in range(100)]
    stale_df = enrich(make_events_df(spark, events), make_catalog_df(spark, RECORDS))
    with settings(spark, {BROADCAST_BYTES.key: "1000"}):
        refreshed_df = enrich(stale_df, make_catalog_df(spark, records))
        assert sum_plan_metric(refreshed_df, "SortMergeJoin", "numOutputRows") == 30
        assert_rows(refreshed_df, brute_force.enrich_events(events, records))


def test_deduplication_and_join_share_shuffle_for_large_catalog(spark):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(
            clean_and_enrich(
                make_events_df(spark, make_edge_case_events(300, seed=3)),
                make_catalog_df(spark, RECORDS),
            )
        )
    join_subplan_lines = plan.split("SortMergeJoin")[1].splitlines()
    (extra_shuffle,) = (
        line for line in join_subplan_lines if "ENSURE_REQUIREMENTS" in line
    )
    assert "_right_product_id" in extra_shuffle
