"""Tests that results stay correct when part of every shuffle is recomputed, as happens after executor loss."""

from __future__ import annotations

import pytest

from tests.faults import losing_shuffle_files
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    settings,
    snapshot_folder,
)
from tillroll.analytics import queries as analytics
from tillroll.analytics import sql as analytics_sql
from tillroll.operators import queries as operators
from tillroll.operators import sql as operators_sql
from tillroll.plans import queries as plans
from tillroll.plans import sql as plans_sql

# Together, these queries cover every operator that samples, numbers rows or iterates.
CASES = {
    operators.analysis_ready_events: operators_sql.ANALYSIS_READY_EVENTS,
    operators.number_events: operators_sql.NUMBER_EVENTS,
    plans.merge_late_events: plans_sql.MERGE_LATE_EVENTS,
    plans.database_round_trip: plans_sql.DATABASE_ROUND_TRIP,
    analytics.price_history: analytics_sql.PRICE_HISTORY,
    analytics.linked_users: analytics_sql.LINKED_USERS,
}


@pytest.mark.parametrize("query", CASES)
def test_shuffle_file_loss_does_not_change_results(spark, query):
    folder = snapshot_folder("sf0.001")
    with settings(
        spark,
        {**LARGE_SCALE_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        with losing_shuffle_files(spark) as affected_shuffles:
            assert_matches_sql(query(spark, folder), CASES[query], folder)
    assert affected_shuffles
