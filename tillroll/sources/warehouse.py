"""A database of Parquet tables with crash-safe writes.

Parquet tables have no transactions, so new data is written to a new folder and the catalog is pointed at it
once the write completes. No files are moved, so this is just as fast on an object store. Job progress is stored
in the table's metadata (``notes``), which is committed together with the data to keep the two consistent.
After a failure, ``recover`` restores a table to a consistent state.

Published files are retained so that running queries can finish; ``unused_folders`` lists those that can be
deleted. Only streaming jobs delete partitions, and only those they have written and replaced themselves.

Each table supports one writer at a time. Readers may briefly find a table missing between two renames.
"""

from __future__ import annotations

import hashlib
import logging
import math
import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.runtime import (
    shared_folder,
    create_small_frame,
    sort_partition_count,
    unique_name,
)
from tillroll.sources.folders import (
    ManagedFolder,
    qualify_path,
    list_files,
    list_folders,
    no_glob,
    rename,
    require_exists,
)
from tillroll.sources.metastore import Metastore, parse_partition_value
from tillroll.sources.names import TABLE_NAME_PATTERN

WRITE_MODES = ("fail", "keep", "append", "replace")
BATCH_COLUMN = "batch"

# Staging and retired table names start with a digit, so they cannot collide with regular table names.
_STAGING_PREFIX = "0_staged_"
_RETIRED_PREFIX = "0_retired_"

TableMetadata = Mapping[str, Any]
PartitionLocations = Mapping[str, str | None]

log = logging.getLogger(__name__)


class TableExistsError(RuntimeError):
    """Raised when a write is rejected because the target table already exists."""


@dataclass
class Warehouse:
    metastore: Metastore
    # Identifies this database's folders, since another database might share its location.
    database_id: str
    # Folders staged by this run and not yet published, keyed by table.
    staged: dict[str, ManagedFolder] = field(default_factory=dict, repr=False)
    # Partition folders written by this run, keyed by table and partition value, and those it has since replaced.
    _live_partitions: dict[tuple[str, str], ManagedFolder] = field(
        default_factory=dict, init=False, repr=False
    )
    _replaced_partitions: dict[str, list[ManagedFolder]] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, location: str | None = None
    ) -> Warehouse:
        """Open ``database``, creating it if needed at ``location`` or the catalog's default location."""
        metastore = Metastore(spark, _validate_table_name(database))
        metastore.create_database(location and qualify_path(spark, location))
        return cls(metastore, metastore.database_id())

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty scratch database in the shared folder."""
        database = unique_name("warehouse")
        return cls.open(spark, database, f"{shared_folder(spark)}/{database}")

    @property
    def spark(self) -> SparkSession:
        return self.metastore.spark

    @property
    def database(self) -> str:
        return self.metastore.database

    @cached_property
    def location(self) -> str:
        return self.metastore.database_location()

    def names(self) -> list[str]:
        """List all tables and views in the database, including staging and retired tables."""
        return self.metastore.names()

    def exists(self, name: str) -> bool:
        return self.metastore.exists(_validate_table_name(name))

    def read(self, name: str) -> DataFrame:
        return self.metastore.read(name)

    def version(self, name: str) -> str | None:
        """Return a fingerprint that changes with every write to the table or a view's base tables, or None if empty.

        Every write creates files with new names, regardless of the writer, so the file names identify the content.
        """
        df = self.read(name)
        return (
            None
            if df.isEmpty()
            else hashlib.sha256(repr(sorted(df.inputFiles())).encode()).hexdigest()[:32]
        )

    def notes(self, name: str) -> TableMetadata:
        """Return the metadata committed with the current data; empty if there is none or the table is missing."""
        return (
            self.metastore.properties(name).get("notes", {})
            if self.exists(name)
            else {}
        )

    def set_notes(self, name: str, notes: TableMetadata) -> None:
        """Replace the table's metadata without changing its data."""
        self.metastore.set_properties(name, notes=notes)

    def create(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> bool:
        """Create an empty table. Return False and change nothing if it already exists."""
        if self.exists(name):
            return False
        self.metastore.create(name, schema, self._new_folder(name).path, partition_by)
        return True

    def attach(self, name: str, path: str, schema: StructType) -> None:
        """Register Parquet files as a table without copying them. Later writes never modify those files."""
        require_exists(self.spark, path)
        self.metastore.create(
            _validate_table_name(name), schema, no_glob(qualify_path(self.spark, path))
        )
        self.metastore.set_properties(name, attached=True)

    def write(self, name: str, df: DataFrame, mode: str = "fail") -> None:
        """Write ``df`` to a table. If it exists, ``mode`` selects whether to fail, keep, append to or replace it."""
        if mode not in WRITE_MODES:
            raise ValueError(f"The mode must be one of {WRITE_MODES}, not {mode!r}.")
        self.recover(name)
        if mode == "replace" or not self.exists(name):
            self.replace(name, df)
        elif mode == "append":
            self.append(name, df)
        elif mode == "fail":
            raise TableExistsError(f"The table {self.database}.{name} exists already.")

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` in one Spark job that commits all rows or none. Missing columns are filled with null."""
        existing_df = self.read(name)
        if unknown_columns := set(df.columns) - set(existing_df.columns):
            raise ValueError(
                f"The table {name} has no column {', '.join(sorted(unknown_columns))}."
            )
        if self.metastore.properties(name).get("attached"):
            self.replace(
                name, existing_df.union(df.to(existing_df.schema)), self.notes(name)
            )
        else:
            self.metastore.insert(name, df)

    def add_column(self, name: str, column: str, data_type: str) -> None:
        """Add the column if it is missing. It reads as null for existing rows, and no files are rewritten."""
        if column not in self.read(name).columns:
            self.metastore.add_column(name, column, data_type)

    def replace(
        self,
        name: str,
        df: DataFrame,
        notes: TableMetadata | None = None,
        reuse: bool = False,
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself. See ``stage``."""
        self.stage(name, df, notes, reuse=reuse)
        self.publish(name)

    def stage(
        self,
        name: str,
        df: DataFrame,
        notes: TableMetadata | None = None,
        hidden: Collection[str] = (),
        reuse: bool = False,
    ) -> DataFrame:
        """Write ``df`` to a staging table and return the staged data. Call ``publish`` or ``discard`` afterwards.

        Existing partitioning is preserved. The ``hidden`` columns are available for validation but are excluded
        from the table schema. If ``notes`` identifies the data, ``reuse`` picks up data that an interrupted run
        staged with the same metadata. Metadata is written last, so a match means the staged data is complete.
        """
        if (
            reuse
            and self.metastore.exists(_STAGING_PREFIX + name)
            and self._staged_notes(name) == notes
        ):
            return self.spark.read.schema(df.schema).parquet(
                self.metastore.location(_STAGING_PREFIX + name)
            )
        self.discard(name)
        partition_column = (
            self.metastore.partition_column(name) if self.exists(name) else None
        )
        partition_by = partition_column if partition_column in df.columns else None
        folder = self.staged[name] = self._new_folder(name)
        try:
            df.write.parquet(folder.path, mode="append", partitionBy=partition_by)
        except Exception:
            self.discard(name)
            raise
        self.metastore.create(
            _STAGING_PREFIX + name, df.drop(*hidden).schema, folder.path, partition_by
        )
        if partition_by:
            self.metastore.find_partitions(_STAGING_PREFIX + name)
        if notes:
            self.metastore.set_properties(_STAGING_PREFIX + name, notes=notes)
        return self.spark.read.schema(df.schema).parquet(folder.path)

    def can_add_files(self, name: str, schema: StructType) -> bool:
        """Return whether the table is unpartitioned, owned by this warehouse and has exactly this schema."""
        is_owned = self._is_own(
            (self.metastore.location(name) or "").rpartition("/")[2]
        )
        return (
            is_owned
            and self.read(name).schema == schema
            and not self.metastore.partition_column(name)
        )

    def publish(self, name: str, add: bool = False) -> None:
        """Swap in the staging table or, with ``add``, append its files to a table that passes ``can_add_files``."""
        self.staged.pop(name, None)
        if add:
            # Commit point: once this property is stored, recovery will complete the append.
            pending_append = {
                "folder": self.metastore.location(_STAGING_PREFIX + name),
                "notes": self._staged_notes(name) or {},
            }
            self.metastore.set_properties(name, addition=pending_append)
            self._apply_addition(name, **pending_append)
            return
        if self.exists(name):
            self._release_retired(name)
            self.metastore.rename(name, _RETIRED_PREFIX + name)
        self.metastore.rename(_STAGING_PREFIX + name, name)
        self._release_retired(name)

    def discard(self, name: str) -> None:
        """Drop the staging table, and delete its files if this run wrote them."""
        self.metastore.drop(_STAGING_PREFIX + name)
        if folder := self.staged.pop(name, None):
            folder.remove()

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        values: Collection[Any],
        notes: TableMetadata | None = None,
    ) -> None:
        """Overwrite the partitions listed in ``values``, and any others present in ``df``, with ``df``.

        The table is created if it is missing. ``df`` may be derived from the table itself, and must have
        no nulls in ``column``.
        """
        self.create(name, df.schema, column)
        if self.metastore.partition_column(name) != column or self.metastore.is_managed(
            name
        ):
            raise ValueError(
                f"The table {name} was not created by replacing partitions of {column}."
            )
        folder = self._new_folder(name).path
        df.to(self.read(name).schema).write.mode("append").partitionBy(column).parquet(
            folder
        )
        # Commit point: once this property is stored, recovery will complete the overwrite.
        patch = {
            "folder": folder,
            "column": column,
            "values": sorted(map(str, values)),
            "notes": notes or {},
        }
        self.metastore.set_properties(name, patch=patch)
        for value, location in self._apply_patch(name, **patch).items():
            if replaced_folder := self._live_partitions.pop((name, value), None):
                self._replaced_partitions.setdefault(name, []).append(replaced_folder)
            if location:
                self._live_partitions[name, value] = ManagedFolder(self.spark, location)

    def release_replaced_partitions(self, name: str) -> None:
        """Delete the files of partitions that this run wrote and later replaced."""
        for folder in self._replaced_partitions.pop(name, []):
            folder.remove()

    def put_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to the partition ``batch = batch_id``, replacing any earlier attempt at that batch."""
        self.create(
            name,
            df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).schema,
            BATCH_COLUMN,
        )
        location = f"{self._new_folder(name).path}/{BATCH_COLUMN}={batch_id}"
        df.write.parquet(location)
        self._point_partitions(name, BATCH_COLUMN, {str(batch_id): location})

    def recover(self, name: str, keep_staged: bool = False) -> None:
        """Restore a consistent state after an interrupted write, and clean up the staging and retired tables.

        A table replacement is rolled back; a file append or partition overwrite is rolled forward. Call this before
        reading a table or its metadata in order to update it. ``keep_staged`` retains staged data for reuse.
        """
        if not self.exists(name) and self.metastore.exists(_RETIRED_PREFIX + name):
            self.metastore.rename(_RETIRED_PREFIX + name, name)
        properties = self.metastore.properties(name) if self.exists(name) else {}
        if patch := properties.get("patch"):
            self._apply_patch(name, **patch)
        if pending_append := properties.get("addition"):
            self._apply_addition(name, **pending_append)
        if not keep_staged:
            self.discard(name)
        self._release_retired(name)

    def recover_all(self, name_filter: Callable[[str], bool]) -> None:
        """Recover tables matching ``name_filter``, including any that a failed job left missing from ``names``."""
        for table in self.names():
            match = re.fullmatch(
                f"(?:{_STAGING_PREFIX}|{_RETIRED_PREFIX})({TABLE_NAME_PATTERN})", table
            )
            if match and name_filter(match[1]):
                self.recover(match[1])

    def unused_folders(self) -> list[str]:
        """List the folders of replaced tables and partitions for manual cleanup. Call only while no job is writing."""
        table_folders = set()
        pending_folders = set()
        live_partitions = set()
        for name in self.names():
            table_folders.add((self.metastore.location(name) or "").rpartition("/")[2])
            if patch := self.metastore.properties(name).get("patch"):
                pending_folders.add(patch["folder"].rpartition("/")[2])
            live_partitions.update(
                tuple(unquote(file).split("/")[-3:-1])
                for file in self.read(name).inputFiles()
            )

        unused = []
        in_use = table_folders | {folder for folder, _ in live_partitions}
        for folder in list_folders(self.spark, self.location):
            path = f"{self.location}/{folder}"
            if folder in pending_folders or not self._is_own(folder):
                continue
            if folder in in_use:
                unused += [
                    f"{path}/{partition}"
                    for partition in list_folders(self.spark, path)
                    if (folder, partition) not in live_partitions
                ]
            else:
                unused.append(path)
        return unused

    def _new_folder(self, name: str) -> ManagedFolder:
        # The table name is only a label here, so it can be truncated to fit file system limits.
        return ManagedFolder.make(
            self.spark,
            self.location,
            f"{_validate_table_name(name)[:100]}-{self.database_id}",
        )

    def _is_own(self, folder_name: str) -> bool:
        return re.fullmatch(rf"\w+-{self.database_id}-\w+", folder_name) is not None

    def _staged_notes(self, name: str) -> TableMetadata | None:
        return self.metastore.properties(_STAGING_PREFIX + name).get("notes")

    def _release_retired(self, name: str) -> None:
        retired_name = _RETIRED_PREFIX + name
        if self.metastore.exists(retired_name) and self.metastore.is_managed(
            retired_name
        ):
            backup_name = unique_name(f"former_{name}")
            log.warning(
                "Keeping the old %s as %s, since dropping a managed table deletes its files.",
                name,
                backup_name,
            )
            self.metastore.rename(retired_name, backup_name)
        else:
            self.metastore.drop(retired_name)

    def _apply_addition(self, name: str, folder: str, notes: TableMetadata) -> None:
        """Move staged files into the table's location and update its metadata. Every step is idempotent."""
        self.metastore.drop(_STAGING_PREFIX + name)
        table_location = self.metastore.location(name)
        for file in list_files(self.spark, folder):
            if file.endswith(".parquet"):
                rename(self.spark, f"{folder}/{file}", f"{table_location}/{file}")
        self.metastore.set_properties(name, notes=notes, addition=None)

    def _apply_patch(
        self,
        name: str,
        folder: str,
        column: str,
        values: list[str],
        notes: TableMetadata,
    ) -> PartitionLocations:
        """Apply a committed partition overwrite and return the new locations. Every step is idempotent."""
        written_locations = {
            parse_partition_value(partition): f"{folder}/{partition}"
            for partition in list_folders(self.spark, folder)
        }
        locations = dict.fromkeys(values) | written_locations
        self._point_partitions(name, column, locations)
        self.metastore.set_properties(name, notes=notes, patch=None)
        return locations

    def _point_partitions(
        self, name: str, column: str, locations: PartitionLocations
    ) -> None:
        """Register each partition at its new location, or drop it if the location is None."""
        existing_partitions = self.metastore.partitions(name)
        for value in existing_partitions & locations.keys():
            if location := locations[value]:
                self.metastore.move_partition(name, column, value, location)
            else:
                self.metastore.drop_partition(name, column, value)
        if new_partitions := {
            value: location
            for value, location in locations.items()
            if location and value not in existing_partitions
        }:
            self.metastore.add_partitions(name, column, new_partitions)


def rebalance_for_write(df: DataFrame, column: str) -> DataFrame:
    """Rebalance by the partition column to avoid every task writing a file to every table partition.

    Adaptive query execution (AQE) still splits a large partition across several tasks.
    """
    return df.hint("rebalance", column)


def repartition_by_row_count(
    df: DataFrame, column: str, estimate_df: DataFrame
) -> DataFrame:
    """Like ``clustered``, but a writing task, which sorts all that it gets, has about ``spark.tillroll.sortRows``.

    Adaptive execution only knows compressed bytes, which may stand for many times as many rows. Here the partitions
    are counted in ``counts_from``, a cheaper frame with much the same values in ``column``. Small ones share a task,
    and a large one is dealt to several by the task that made each row, which also spreads exact copies.
    """
    spark = df.sparkSession
    row_counts = dict(estimate_df.groupBy(column).count().collect())
    total_rows = sum(row_counts.values())
    num_tasks = sort_partition_count(spark, total_rows)
    if not num_tasks:
        return rebalance_for_write(df, column)
    rows_per_task = math.ceil(total_rows / num_tasks)
    assigned_rows = 0
    assignments = []
    for value, count in row_counts.items():
        assignments.append(
            (value, assigned_rows // rows_per_task, math.ceil(count / rows_per_task))
        )
        assigned_rows += count
    schema = (
        StructType([df.schema[column]])
        .add("_first_task", "integer")
        .add("_tasks", "integer")
    )
    source_partition_id = F.spark_partition_id()
    task_id = F.coalesce(
        F.col("_first_task") + source_partition_id % F.col("_tasks"),
        source_partition_id % num_tasks,
    )
    assigned_df = df.join(
        F.broadcast(create_small_frame(spark, assignments, schema)), column, "left"
    ).withColumn("_task", task_id)
    return assigned_df.repartitionById(num_tasks, "_task").select(*df.columns)


def _validate_table_name(name: str) -> str:
    if not re.fullmatch(TABLE_NAME_PATTERN, name):
        raise ValueError(f"{name!r} is not a valid name for a table or database.")
    return name
