"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import Warehouse, schemas
from tillroll.runtime import (
    BROADCAST_BYTES,
    HOT_KEYS,
    MAX_BLOCKS,
    SAMPLE_ONE_IN,
    create_small_frame,
)

# The last minute of a month, so that small offsets cross minute, day and month boundaries.
T0 = datetime(2024, 10, 31, 23, 59, tzinfo=timezone.utc)

# Force even small inputs through the code paths for large, skewed data.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES.key: "0",
    HOT_KEYS.key: "3",
    SAMPLE_ONE_IN.key: "2",
    MAX_BLOCKS.key: "500",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Make a few thousand rows far exceed the sort limit of the session's shuffle partitions.
SMALL_SORT_CONF = {
    "spark.tillroll.sortRows": "200",
    SAMPLE_ONE_IN.key: "10",
    "spark.sql.shuffle.partitions": "2",
}


class Event(NamedTuple):
    event_time: datetime | None
    event_type: str | None
    product_id: int | None
    price: Decimal | None
    user_id: int | None
    user_session: str | None


def timestamp_at(seconds: float | None) -> datetime | None:
    return None if seconds is None else T0 + timedelta(seconds=seconds)


def event(seconds, kind="view", product=10, price="1.00", user=1, session="a") -> Event:
    return Event(
        timestamp_at(seconds),
        kind,
        product,
        None if price is None else Decimal(price),
        user,
        session,
    )


def make_events_df(spark: SparkSession, events: Iterable[Event]) -> DataFrame:
    return create_small_frame(spark, events, schemas.EVENTS)


def make_event_log_df(spark: SparkSession, events: Iterable[Event]) -> DataFrame:
    """Create an event log DataFrame with ``seq`` values 10, 20, 30, ..."""
    return create_small_frame(spark, add_sequence_numbers(events), schemas.EVENT_LOG)


def make_catalog_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return create_small_frame(spark, add_sequence_numbers(records), schemas.CATALOG)


def add_sequence_numbers(rows: Iterable[tuple]) -> list[tuple]:
    return [(10 * index, *row) for index, row in enumerate(rows, start=1)]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as plain tuples, with timestamps in UTC regardless of the system time zone."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    assert Counter(collect_rows(df)) == Counter(map(tuple, expected))


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    """Sum a metric over all operators with the given name in the final plan."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == operator:
            total += node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack.extend(
                node.children().apply(n) for n in range(node.children().size())
            )
    return total


def get_table_scans(df: DataFrame, table: str) -> list[str]:
    """Return the Parquet scans of a snapshot table in the final plan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return [
            line
            for line in get_final_plan(df).splitlines()
            if "FileScan" in line and f"{table}.parquet" in line
        ]


def get_max_task_share(df: DataFrame) -> float:
    """Return the largest fraction of rows output by any final-stage task, with partition coalescing disabled."""
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows_per_task = Counter(
            row[-1]
            for row in collect_rows(df.withColumn("task", F.spark_partition_id()))
        )
    return max(rows_per_task.values()) / rows_per_task.total()


def get_max_task_rows(df: DataFrame) -> int:
    """Return the largest number of rows output by any final-stage task."""
    return max(
        Counter(
            row[-1]
            for row in collect_rows(df.withColumn("task", F.spark_partition_id()))
        ).values()
    )


def list_data_files(warehouse: Warehouse, table: str, partition: str) -> set[str]:
    """Return the data files that the table currently references for a partition."""
    return {
        file for file in warehouse.read(table).inputFiles() if f"/{partition}/" in file
    }


def find_orphaned_files(warehouse: Warehouse) -> set[Path]:
    """Return the data files in the warehouse directory that no table references."""
    referenced_files = {
        to_local_path(file)
        for name in warehouse.names()
        for file in warehouse.read(name).inputFiles()
    }
    return set(to_local_path(warehouse.location).rglob("*.parquet")) - referenced_files


def to_local_path(uri: str) -> Path:
    return Path(urlparse(uri).path)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def snapshot_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB with each snapshot table registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, folder: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that column names, types and rows match the SQL result, allowing float error from summation order."""
    actual, expected = df.toArrow(), run_sql(sql, folder)
    assert _get_schema_signature(actual) == _get_schema_signature(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name].cast(actual[name].type)):
            mismatches = (
                (a, b)
                for a, b in zip(actual.to_pylist(), expected.to_pylist())
                if a[name] != b[name]
            )
            raise AssertionError(f"{name} differs first in {next(mismatches)}")


def _get_schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split(", tz=")[0]) for field in table.schema]
