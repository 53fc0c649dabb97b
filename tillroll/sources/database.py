"""Read and write relational database tables over parallel JDBC connections."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from tillroll.runtime import is_local_mode, checkpoint_and_measure, scratch_folder

# ID of the partition that wrote the row. Partitioning reads on it keeps them balanced regardless of data skew.
SLICE = "load_slice"

_JDBC_CONF_PREFIX = "spark.tillroll.jdbc."
_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``url`` and ``options`` are excluded from ``repr`` as they may contain a password."""

    url: str = field(repr=False)
    # Any of Spark's JDBC options, such as user and password.
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """The database named by ``spark.tillroll.jdbc.url``; other settings with that prefix become options.

        Without the setting, a single-machine session gets a new embedded database that only its process sees.
        """
        settings = spark.conf.getAll
        options = {
            key.removeprefix(_JDBC_CONF_PREFIX): value
            for key, value in settings.items()
            if key.startswith(_JDBC_CONF_PREFIX)
        }
        connections = int(options.pop("connections", cls.connections))
        if url := options.pop("url", None):
            return cls(url, options, connections)
        folder = (
            urlparse(scratch_folder(spark, "database"))
            if is_local_mode(spark)
            else None
        )
        if folder is None or folder.scheme not in ("", "file"):
            raise RuntimeError(
                f"Set {_JDBC_CONF_PREFIX}url to a database that all executors can reach."
            )
        return cls(
            f"jdbc:derby:{os.path.abspath(folder.path)};create=true",
            options,
            connections,
        )

    def write(self, table: str, df: DataFrame) -> None:
        """Create ``table`` and write each row of ``df`` exactly once. Fail if the table already exists.

        Each connection commits independently, so losing an executor just after its commit duplicates its
        rows. A row count check detects this, and the write is retried in overwrite mode.
        """
        encoded = df.withColumns(
            {name: F.unix_micros(name) for name in self._micros_columns(df.schema)}
        )
        source = checkpoint_and_measure(
            encoded.repartition(self.connections).withColumn(
                SLICE, F.spark_partition_id()
            )
        )
        for attempt in range(_WRITE_ATTEMPTS):
            self._send(table, source.frame, "overwrite" if attempt else "errorifexists")
            if (
                self._ask(
                    df.sparkSession, f"SELECT COUNT(*) AS stored_rows FROM {table}"
                )[0]
                == source.rows
            ):
                return
        raise RuntimeError(
            f"The table {table} does not hold the {source.rows} rows that were sent."
        )

    def read(
        self, spark: SparkSession, table: str, schema: StructType, split_by: str = SLICE
    ) -> DataFrame:
        """Read the ``schema`` columns from ``table`` in parallel, range-partitioned on ``split_by``.

        For a table not created by ``write``, pass any integer column. Rows where it is null are included.
        """
        min_value, max_value = self._ask(
            spark,
            f'SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {table}',
        )
        df = spark.read.jdbc(
            self.url,
            table,
            column=split_by,
            lowerBound=min_value or 0,
            upperBound=(max_value or 0) + 1,
            numPartitions=self.connections,
            properties={"fetchsize": "10000", **self.options},
        )
        column_types = {name.lower(): data_type for name, data_type in df.dtypes}
        micros_columns = [
            name
            for name in _get_timestamp_columns(schema)
            if column_types[name.lower()] == "bigint"
        ]
        decoded = df.withColumns(
            {name: F.timestamp_micros(name) for name in micros_columns}
        )
        return decoded.select(
            *(
                F.col(column.name).cast(column.dataType).alias(column.name)
                for column in schema
            )
        )

    def _micros_columns(self, schema: StructType) -> list[str]:
        """Return the timestamp columns to store as epoch microseconds.

        Spark maps timestamps to a time-zone-aware type in PostgreSQL. For other databases they would be converted
        to the JVM's local time, which is ambiguous during the repeated hour when daylight saving time ends.
        """
        return (
            []
            if self.url.startswith("jdbc:postgresql:")
            else _get_timestamp_columns(schema)
        )

    def _send(self, table: str, df: DataFrame, mode: str) -> None:
        df.write.jdbc(self.url, table, mode, {"batchsize": "10000", **self.options})

    def _ask(self, spark: SparkSession, query: str) -> Row:
        """Push ``query`` down to the database and return its single result row."""
        return spark.read.jdbc(
            self.url, f"({query}) answer", properties=dict(self.options)
        ).first()


def _get_timestamp_columns(schema: StructType) -> list[str]:
    return [
        column.name for column in schema if isinstance(column.dataType, TimestampType)
    ]
