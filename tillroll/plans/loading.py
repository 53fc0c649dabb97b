"""Load delivered CSV files into typed tables."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.shop import sum_money
from tillroll.operators.joins import union_all
from tillroll.runtime import checkpoint, create_small_frame
from tillroll.sources.delivery import (
    CsvFile,
    CsvDialect,
    list_delivered_files,
    read_catalog,
)
from tillroll.sources.folders import stamp
from tillroll.sources.names import (
    CATALOG_FILE,
    CATALOG_TABLE,
    CSV_SUFFIX,
    EVENTS_TABLE,
    table_for_file,
)
from tillroll.sources.records import parse_records, sorted_out_lines
from tillroll.sources.warehouse import Warehouse

LOAD_MODES = ("append", "resume", "replace")
# A file whose name maps to one of these tables is reported as ``bad_name``.
RESERVED_TABLES = (EVENTS_TABLE, CATALOG_TABLE)

log = logging.getLogger(__name__)


class FileStatus(NamedTuple):
    file_name: str
    status: str
    table_name: str | None = None
    data_lines: int | None = None
    invalid_lines: int | None = None


_REPORT_SCHEMA = "file_name string, status string, table_name string, data_lines long, invalid_lines long"


def create_event_tables(
    warehouse: Warehouse, folder: str, reserved: Collection[str] = RESERVED_TABLES
) -> DataFrame:
    """Create an empty event table for each CSV file in ``folder``, regardless of its contents.

    Reports each file as ``created``, ``exists`` (the table is left unchanged), ``bad_name`` or ``ignored``.
    """
    report = []
    for file_name in list_delivered_files(warehouse.spark, folder):
        if (table := table_for_file(file_name)) and table not in reserved:
            warehouse.recover(table)
            created = warehouse.create(table, schemas.EVENTS)
            report.append(
                FileStatus(file_name, "created" if created else "exists", table)
            )
        else:
            report.append(_rejected_file_status(file_name))
    return create_small_frame(warehouse.spark, report, _REPORT_SCHEMA).select(
        "file_name", "status", "table_name"
    )


def load_event_files(
    warehouse: Warehouse,
    folder: str,
    mode: str = "append",
    dialect: CsvDialect = CsvDialect(),
    parallel_tables: int = 8,
    reserved: Collection[str] = RESERVED_TABLES,
) -> DataFrame:
    """Atomically load each CSV file in ``folder`` into the table named after it.

    A file with any invalid line is rejected and its table left unchanged; other files still load. Each table tracks
    its loaded files. ``append`` loads a file even if it was loaded before, ``resume`` skips such files, and
    ``replace`` overwrites each table that receives a valid file with the rows from this delivery.

    Reports each file as ``loaded``, ``rejected``, ``already_loaded``, ``bad_name`` or ``ignored``.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"The mode must be one of {LOAD_MODES}, not {mode!r}.")
    report, files_by_table = [], defaultdict(list)
    for file_name in list_delivered_files(warehouse.spark, folder):
        if (table := table_for_file(file_name)) and table not in reserved:
            files_by_table[table].append(file_name)
        else:
            report.append(_rejected_file_status(file_name))

    # Each file is a separate Spark job. Run several concurrently so small files don't leave the cluster idle.
    inherit_job_group = inheritable_thread_target(warehouse.spark)
    loads = [
        partial(
            inherit_job_group(_load_table),
            warehouse,
            table,
            folder,
            file_names,
            mode,
            dialect,
        )
        for table, file_names in files_by_table.items()
    ]
    with ThreadPoolExecutor(parallel_tables) as pool:
        for statuses in pool.map(lambda load: load(), loads):
            report += statuses
    return create_small_frame(warehouse.spark, sorted(report), _REPORT_SCHEMA)


def read_loaded_events(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Union the given event tables, tagging each row with its source ``table_name``."""
    empty_df = create_small_frame(warehouse.spark, [], schemas.EVENTS)
    dfs_by_table = {table: warehouse.read(table) for table in tables} or {"": empty_df}
    return union_all(
        df.select(F.lit(table).alias("table_name"), "*")
        for table, df in dfs_by_table.items()
    )


def load_totals(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Return control totals for the given event tables, including empty ones, to reconcile a load with its source."""
    totals = (
        read_loaded_events(warehouse, tables)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("row_count"),
            sum_money().alias("price_total"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
    table_names_df = create_small_frame(
        warehouse.spark, [(table,) for table in tables], "table_name string"
    )
    return table_names_df.join(totals, "table_name", "left").fillna(0)


def load_catalog(
    warehouse: Warehouse, folder: str, table: str = CATALOG_TABLE, newline: str = "\n"
) -> bool:
    """Load ``item.csv`` once, storing each record's position as ``seq``. Returns False if the table already exists.

    A missing file or an invalid record raises an error without creating the table, so the load can be retried.
    """
    warehouse.recover(table)
    if warehouse.exists(table):
        return False
    warehouse.replace(
        table, read_catalog(warehouse.spark, folder, CATALOG_FILE, newline)
    )
    return True


def extend_catalog(
    warehouse: Warehouse, additions: DataFrame, table: str = CATALOG_TABLE
) -> None:
    """Append records with the next ``delivery`` number, so existing records take precedence on ties."""
    warehouse.recover(table)
    warehouse.add_column(table, schemas.DELIVERY, "int")
    last_delivery = warehouse.read(table).agg(F.max(schemas.DELIVERY)).first()[0] or 0
    warehouse.append(
        table, additions.withColumn(schemas.DELIVERY, F.lit(last_delivery + 1))
    )


def load_with_quarantine(
    warehouse: Warehouse, lines: DataFrame, table: str, quarantine_table: str
) -> None:
    """Load valid raw event ``lines`` into ``table`` and invalid ones into ``quarantine_table``, overwriting both."""
    with sorted_out_lines(lines) as (valid_df, invalid_df):
        warehouse.write(quarantine_table, invalid_df, "replace")
        warehouse.write(table, valid_df, "replace")


def _rejected_file_status(file_name: str) -> FileStatus:
    return FileStatus(
        file_name, "bad_name" if file_name.endswith(CSV_SUFFIX) else "ignored"
    )


def _load_table(
    warehouse: Warehouse,
    table: str,
    folder: str,
    file_names: Sequence[str],
    mode: str,
    dialect: CsvDialect,
) -> list[FileStatus]:
    """Load a table's files sequentially. Multiple files map to one table only when their names differ in case."""
    warehouse.recover(table, keep_staged=True)
    should_append = mode != "replace" and warehouse.exists(table)
    report = []
    for file_name in file_names:
        if mode == "resume" and file_name in warehouse.notes(table).get("files", []):
            report.append(FileStatus(file_name, "already_loaded", table))
        else:
            report.append(
                _load_file(warehouse, table, folder, file_name, dialect, should_append)
            )
            should_append = should_append or report[-1].status == "loaded"
    warehouse.discard(table)
    warehouse.create(table, schemas.EVENTS)
    return report


def _load_file(
    warehouse: Warehouse,
    table: str,
    folder: str,
    file_name: str,
    dialect: CsvDialect,
    should_append: bool,
) -> FileStatus:
    """Stage the file's rows with a validity flag and publish them if all are valid. The file is read only once."""
    spark = warehouse.spark
    path = f"{folder}/{file_name}"
    csv_file = CsvFile.open(spark, path, dialect.newline)
    raw_df = (csv_file.records() if dialect.line_breaks else csv_file.lines()).select(
        "line_text"
    )
    parsed_df = parse_records(raw_df, schemas.EVENTS, dialect.line_breaks).select(
        *schemas.EVENT_COLUMNS, "is_valid"
    )
    loaded_files = warehouse.notes(table).get("files", []) if should_append else []
    metadata = {
        "files": [*loaded_files, file_name],
        "last_source": [path, *stamp(spark, path), *astuple(dialect)],
    }
    staged_df = warehouse.stage(
        table, parsed_df, metadata, hidden=["is_valid"], reuse=True
    )

    ((total_count, invalid_count),) = staged_df.agg(
        F.count("*"), F.count_if(~F.col("is_valid"))
    ).collect()
    if invalid_count:
        log.warning(
            "Rejected %s: %d of its %d lines are invalid.",
            file_name,
            invalid_count,
            total_count,
        )
        warehouse.discard(table)
    elif not should_append or warehouse.can_add_files(table, schemas.EVENTS):
        warehouse.publish(table, add=should_append)
    else:
        # The files of an externally created table must not be modified, so copy it into the warehouse.
        combined_df = warehouse.read(table).unionByName(
            checkpoint(staged_df.drop("is_valid")), allowMissingColumns=True
        )
        warehouse.replace(table, combined_df, {"files": metadata["files"]})
    return FileStatus(
        file_name,
        "rejected" if invalid_count else "loaded",
        table,
        total_count,
        invalid_count,
    )
