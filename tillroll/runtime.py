"""Spark session utilities: configuration, shared storage and reliable checkpoints."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillroll.sources.folders import ManagedFolder, no_glob

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression costs more than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_WORD_BYTES = 8
_HASH_ENTRY_BYTES = 32


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting that tunes how work is distributed without affecting results."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


BROADCAST_BYTES = IntSetting("spark.tillroll.broadcastBytes", 64 * 1024 * 1024)
SKEW_TABLE_BYTES = IntSetting("spark.tillroll.skewTableBytes", 32 * 1024 * 1024)
HOT_KEYS = IntSetting("spark.tillroll.hotKeys", 10_000)
SAMPLE_ONE_IN = IntSetting("spark.tillroll.sampleOneIn", 5_000)
MAX_BLOCKS = IntSetting("spark.tillroll.maxBlocks", 200_000)
SORT_ROWS = IntSetting("spark.tillroll.sortRows", 400_000)


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended defaults. The library's results do not depend on them."""
    builder = SparkSession.builder.appName("tillroll").config(
        map={**_SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tillroll-")
    if checkpoint_dir is None or urlparse(folder).path not in checkpoint_dir:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_name(label: str) -> str:
    return f"tillroll_{label}_{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{shared_folder(spark)}/{unique_name(label)}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``frame`` like ``checkpoint``, but as Parquet for compression, column pruning and filter pushdown.

    Files are written under ``folder``. By default they are kept in the shared folder until the application exits.
    """
    spark = frame.sparkSession
    if folder is None:
        temp_folder = ManagedFolder.make(spark, shared_folder(spark), "stored")
        temp_folder.remove_at_exit()
        folder = temp_folder.path
    path = f"{folder}/{unique_name('table')}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(no_glob(path))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether broadcast joins are enabled and ``size_bytes`` is within the broadcast threshold."""
    broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return not broadcast_disabled and size_bytes <= BROADCAST_BYTES.of(spark)


def sort_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """How many tasks keep all cores busy and sort at most ``spark.tillroll.sortRows`` of so many rows each.

    None if one task could sort them all, which leaves the choice to adaptive execution.
    """
    num_partitions = math.ceil(row_count / SORT_ROWS.of(spark))
    return (
        max(num_partitions, spark.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


@dataclass(frozen=True)
class MeasuredFrame:
    """A checkpointed DataFrame with its row count, estimated join hash table size in bytes and any extra aggregates."""

    frame: DataFrame
    rows: int
    size: int
    totals: Mapping[str, Any]

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.frame.sparkSession, self.size)

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small enough, or a sort-merge join hint otherwise."""
        return self.frame.hint("broadcast" if self.is_small else "merge")


def checkpoint_and_measure(frame: DataFrame, **totals: Column) -> MeasuredFrame:
    """Checkpoint ``frame``, then compute its row count, size and the ``totals`` aggregates from the checkpoint."""
    aggregates = {
        "_rows": F.count("*"),
        "_size": F.sum(row_bytes(frame.schema)),
        **totals,
    }
    checkpointed = checkpoint(frame)
    (stats,) = checkpointed.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    ).collect()
    return MeasuredFrame(
        checkpointed,
        stats["_rows"],
        stats["_size"] or 0,
        {name: stats[name] for name in totals},
    )


def row_bytes(schema: StructType) -> Column:
    """Estimate the bytes per row that the ``schema`` columns occupy in a join hash table."""
    return sum(
        (_value_bytes(F.col(field.name), field.dataType) for field in schema),
        F.lit(_HASH_ENTRY_BYTES),
    )


def _value_bytes(value: Column, data_type: DataType) -> Column:
    word_bytes = F.lit(_WORD_BYTES).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            2 * word_bytes,
        )
    if isinstance(data_type, (StringType, BinaryType)):
        return 2 * word_bytes + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            word_bytes,
            lambda acc, element: acc + _value_bytes(element, data_type.elementType),
        )
        return 2 * word_bytes + F.coalesce(array_bytes, F.lit(0))
    if isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        return _value_bytes(F.map_keys(value), keys_type) + _value_bytes(
            F.map_values(value), values_type
        )
    return word_bytes


def evaluate_once(
    frame: DataFrame, passthrough_columns: Sequence[str], *columns: Column
) -> DataFrame:
    """Select ``passthrough_columns`` and ``columns``, using a single-row generator as an optimization barrier.

    Catalyst would otherwise inline a column's whole expression into every downstream filter or join that references it.
    """
    return frame.select(*passthrough_columns, F.inline(F.array(F.struct(*columns))))


def create_small_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, via Arrow to avoid using Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
