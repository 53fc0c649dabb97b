"""Catalog operations for the warehouse. Each is a single step, and none deletes the files of an external table."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PROPERTY_PREFIX = "tillroll."
_DATABASE_ID_PROPERTY = _PROPERTY_PREFIX + "id"


@dataclass
class Metastore:
    """A database in the Spark catalog. Its tables are external and have at most one partition column."""

    spark: SparkSession
    database: str

    def create_database(self, location: str | None) -> None:
        location_clause = f" LOCATION {_quote_literal(location)}" if location else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)}{location_clause}"
        )

    def database_id(self) -> str:
        """Return a random ID, generated on first use, that distinguishes databases sharing a location."""
        properties = self._describe(
            f"DESCRIBE DATABASE EXTENDED {_quote_identifier(self.database)}"
        )["Properties"]
        if match := re.search(rf"\({_DATABASE_ID_PROPERTY},(\w+)\)", properties):
            return match[1]
        new_id = uuid.uuid4().hex[:8]
        self.spark.sql(
            f"ALTER DATABASE {_quote_identifier(self.database)} SET DBPROPERTIES ('{_DATABASE_ID_PROPERTY}' = '{new_id}')"
        )
        return new_id

    def database_location(self) -> str:
        return self._describe(f"DESCRIBE DATABASE {_quote_identifier(self.database)}")[
            "Location"
        ]

    def names(self) -> list[str]:
        tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.database)}"
        ).collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._id(name))

    def is_managed(self, name: str) -> bool:
        """Return whether the table is managed, so that dropping it would delete its files."""
        return self.spark.catalog.getTable(self._id(name)).tableType == "MANAGED"

    def read(self, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(self._id(name))
        return self.spark.table(self._id(name))

    def create(
        self,
        name: str,
        schema: StructType,
        location: str,
        partition_by: str | None = None,
    ) -> None:
        columns_ddl = schema.toNullable().toDDL()
        partition_clause = (
            f"PARTITIONED BY ({_quote_identifier(partition_by)})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self._id(name)} ({columns_ddl}) USING parquet {partition_clause} LOCATION {_quote_literal(location)}"
        )

    def insert(self, name: str, df: DataFrame) -> None:
        """Append ``df``, matching columns by name and filling missing columns with null."""
        df.to(self.read(name).schema).write.insertInto(self._id(name))

    def add_column(self, name: str, column: str, data_type: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._id(name)} ADD COLUMN {_quote_identifier(column)} {data_type}"
        )

    def rename(self, name: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {self._id(name)} RENAME TO {self._id(new_name)}")

    def drop(self, name: str) -> None:
        if self.exists(name):
            self.spark.sql(f"DROP TABLE {self._id(name)}")

    def properties(self, name: str) -> dict[str, Any]:
        """Return the table properties stored by ``set_properties``."""
        raw_properties = self._describe(f"SHOW TBLPROPERTIES {self._id(name)}")
        return {
            key.removeprefix(_PROPERTY_PREFIX): json.loads(bytes.fromhex(value))
            for key, value in raw_properties.items()
            if key.startswith(_PROPERTY_PREFIX)
        }

    def set_properties(self, name: str, **properties: Any) -> None:
        """Store JSON values as table properties in a single statement."""
        # Hex-encode the values because Spark redacts properties containing "url" or "token", such as "hourly.csv".
        assignments = (
            f"'{_PROPERTY_PREFIX}{key}' = '{json.dumps(value).encode().hex()}'"
            for key, value in properties.items()
        )
        self.spark.sql(
            f"ALTER TABLE {self._id(name)} SET TBLPROPERTIES ({', '.join(assignments)})"
        )

    def partition_column(self, name: str) -> str | None:
        col_names = [
            row.col_name
            for row in self.spark.sql(f"DESCRIBE TABLE {self._id(name)}").collect()
        ]
        return col_names[-1] if "# Partition Information" in col_names else None

    def partitions(self, name: str) -> set[str]:
        """Return the partition values as strings."""
        return {
            parse_partition_value(partition_name)
            for (partition_name,) in self.spark.sql(
                f"SHOW PARTITIONS {self._id(name)}"
            ).collect()
        }

    def find_partitions(self, name: str) -> None:
        """Discover and register the partitions under the table's location."""
        self.spark.catalog.recoverPartitions(self._id(name))

    def add_partitions(
        self, name: str, column: str, locations: Mapping[str, str]
    ) -> None:
        clauses = (
            f"{_format_partition_spec(column, value)} LOCATION {_quote_literal(location)}"
            for value, location in locations.items()
        )
        self.spark.sql(f"ALTER TABLE {self._id(name)} ADD {' '.join(clauses)}")

    def move_partition(self, name: str, column: str, value: str, location: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._id(name)} {_format_partition_spec(column, value)} SET LOCATION {_quote_literal(location)}"
        )

    def drop_partition(self, name: str, column: str, value: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self._id(name)} DROP {_format_partition_spec(column, value)}"
        )

    def location(self, name: str) -> str | None:
        """Return the table's location, or None for a view."""
        return self._describe(f"DESCRIBE TABLE EXTENDED {self._id(name)}").get(
            "Location"
        )

    def _describe(self, statement: str) -> dict[str, str]:
        return {row[0]: row[1] for row in self.spark.sql(statement).collect()}

    def _id(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"


def parse_partition_value(partition_name: str) -> str:
    """Extract the value from a partition folder name of the form ``column=value``."""
    return unquote(partition_name.partition("=")[2])


def _format_partition_spec(column: str, value: str) -> str:
    return f"PARTITION ({_quote_identifier(column)} = {_quote_literal(value)})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
