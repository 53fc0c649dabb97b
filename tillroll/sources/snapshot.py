"""Read a snapshot: a folder of the shop's raw tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas
from tillroll.operators.joins import union_all
from tillroll.sources.folders import no_glob
from tillroll.sources.names import is_monthly_table

# Event tables that are loaded but not yet merged into the event log.
PENDING_TABLES = ("data_2025_mar", "data_2025_apr", "data_2025_may", "data_2025_june")
# Raw catalog tables: the initial file and a later update.
CATALOG_DELIVERIES = ("catalog_lines", "catalog_update_lines")
# A month of events that was redelivered with corrections.
RESENT_TABLE = "resent_2025_feb"
RESENT_MONTH = date(2025, 2, 1)

_SCHEMAS = {
    "shop_events": schemas.EVENT_LOG,
    "product_catalog": schemas.CATALOG,
    "catalog_additions": schemas.CATALOG,
    "event_files": "file_name string",
    "event_lines": schemas.RAW_LINES,
    **dict.fromkeys(CATALOG_DELIVERIES, schemas.RAW_RECORDS),
    **dict.fromkeys([*PENDING_TABLES, RESENT_TABLE], schemas.EVENTS),
}


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[table]).parquet(
            no_glob(self.path(table))
        )

    @property
    def log(self) -> DataFrame:
        """The combined event log before cleaning, with the load order in ``seq``."""
        return self.read("shop_events")

    @property
    def events(self) -> DataFrame:
        """The six event columns of the log."""
        return self.log.drop("seq")

    @property
    def pending(self) -> dict[str, DataFrame]:
        return {table: self.read(table) for table in PENDING_TABLES}

    @property
    def new_months(self) -> DataFrame:
        """The union of all pending tables that match the monthly naming pattern."""
        return union_all(
            self.read(table) for table in PENDING_TABLES if is_monthly_table(table)
        )

    @property
    def all_events(self) -> DataFrame:
        return self.events.unionByName(self.new_months)

    @property
    def catalog(self) -> DataFrame:
        return self.read("product_catalog")

    @property
    def additions(self) -> DataFrame:
        """Catalog records from a later delivery."""
        return self.read("catalog_additions")

    @property
    def lines(self) -> DataFrame:
        """The raw data lines of the delivered event files."""
        return self.read("event_lines")

    @property
    def files(self) -> DataFrame:
        """The ``file_name`` of every file in the event delivery."""
        return self.read("event_files")
