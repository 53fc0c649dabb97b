"""Test JDBC reads and writes against an embedded, in-process database."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from tests.snapshots import make_edge_case_events
from tests.support import assert_rows, event, make_events_df, settings
from tillroll import schemas
from tillroll.sources.database import SLICE, Database


def test_edge_case_rows_round_trip_over_multiple_connections(spark):
    # The first two timestamps are both 01:30 in the JVM time zone, on the night daylight saving time ends.
    rows = [
        event(192_660.000001),
        event(196_260.000001),
        event(-15e9),
        event(0, " ß表😀 " * 20_000),
        *make_edge_case_events(200, 1),
    ]
    database = Database.from_session(spark)
    database.write("events", make_events_df(spark, rows))
    result_df = database.read(spark, "events", schemas.EVENTS)
    assert result_df.schema == schemas.EVENTS
    assert result_df.rdd.getNumPartitions() == database.connections
    assert_rows(result_df, rows)


def test_reads_externally_created_table_with_nullable_partition_column(spark):
    rows = [
        event(second, product=product)
        for second in (0, None)
        for product in (None, -7, 0, 2**31 - 1)
    ]
    database = Database.from_session(spark)
    make_events_df(spark, rows).write.jdbc(database.url, "events")
    assert_rows(
        database.read(spark, "events", schemas.EVENTS, split_by="product_id"), rows
    )


def test_write_to_existing_table_raises_and_preserves_data(spark):
    database = Database.from_session(spark)
    database.write("events", make_events_df(spark, [event(0)]))
    with pytest.raises(AnalysisException, match="already exists"):
        database.write("events", make_events_df(spark, [event(1)]))
    assert_rows(database.read(spark, "events", schemas.EVENTS), [event(0)])


def test_task_retry_does_not_leave_duplicate_rows(spark):
    class TaskRetryDatabase(Database):
        def _send(self, table, df, mode):
            super()._send(table, df, mode)
            if mode == "errorifexists":
                super()._send(table, df.filter(df[SLICE] == 0), "append")

    rows = [event(second) for second in range(100)]
    database = TaskRetryDatabase(Database.from_session(spark).url)
    database.write("events", make_events_df(spark, rows))
    assert_rows(database.read(spark, "events", schemas.EVENTS), rows)


def test_reads_connection_config_from_session_and_hides_credentials(spark):
    # The URL and password are dummy test values.
    jdbc_conf = {
        "url": "jdbc:postgresql://db.invalid/shop?password=sesame",
        "password": "sesame",
        "connections": "2",
    }
    with settings(
        spark, {f"spark.tillroll.jdbc.{key}": value for key, value in jdbc_conf.items()}
    ):
        database = Database.from_session(spark)
    assert database == Database(jdbc_conf["url"], {"password": "sesame"}, 2)
    assert "sesame" not in f"{database} {database!r}"
