"""Tests that every exact query matches its reference SQL on typical, edge-case and empty snapshots."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    settings,
    snapshot_folder,
)
from tillroll.discovery import get_module_queries

CASES = {
    name: (query, getattr(import_module(f"tillroll.{package}.sql"), name.upper()))
    for package in ("operators", "plans", "audits", "analytics", "streaming")
    for name, query in get_module_queries(
        import_module(f"tillroll.{package}.queries")
    ).items()
    if not name.startswith("approx_")
}


@pytest.fixture(
    scope="module", params=["shop_data", "odd_rows_as_if_huge", "empty_tables"]
)
def comparisons(request, spark, odd_snapshot, empty_snapshot):
    """Return a completed comparison future per selected query. Queries run concurrently, as one leaves most cores idle."""
    folder, conf = {
        "shop_data": (snapshot_folder("sf0.01"), {}),
        "odd_rows_as_if_huge": (
            odd_snapshot,
            {**LARGE_SCALE_CONF, "spark.sql.session.timeZone": "America/St_Johns"},
        ),
        "empty_tables": (empty_snapshot, {}),
    }[request.param]
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }

    def compare_with_sql(query, sql):
        assert_matches_sql(query(spark, folder), sql, folder)

    with settings(spark, conf), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare_with_sql, *case)
            for name, case in CASES.items()
            if name in selected_names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
