"""Restate a month of raw events from a corrected delivery, with the same result as a full rebuild.

Whether an event is a duplicate depends only on the raw events in the preceding second. Restating a month therefore
affects only its own rows and those in the first second of the next month. No other partitions are rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import shift_timestamp, utc_midnight, utc_month
from tillroll.operators.products import clean_and_enrich
from tillroll.operators.repeats import REPEAT_GAP
from tillroll.runtime import checkpoint
from tillroll.schemas import EVENT_COLUMNS
from tillroll.sources.names import CATALOG_TABLE, EVENTS_TABLE
from tillroll.sources.warehouse import Warehouse, rebalance_for_write

# Partition column: the first day of the UTC month as a string, or "untimed" if event_time is null.
MONTH = "month"


@dataclass(frozen=True)
class MonthlyLog:
    """The ``raw`` events and the cleaned, enriched ``table`` derived from them, both partitioned by month."""

    warehouse: Warehouse
    raw: str = "raw_events"
    table: str = EVENTS_TABLE
    catalog: str = CATALOG_TABLE

    def start(self, events: DataFrame) -> None:
        """Initialize both tables from historical events."""
        self._store(self.raw, events.select(*EVENT_COLUMNS), [])
        self._store(
            self.table,
            clean_and_enrich(
                self.warehouse.read(self.raw), self.warehouse.read(self.catalog)
            ),
            [],
        )

    def restate(self, month: date, delivery: DataFrame) -> None:
        """Replace all raw events for ``month`` with the events in ``delivery`` that fall within that month.

        Other delivered rows go to ``<raw>_set_aside``. The raw partition is overwritten last, so a failure leaves it
        intact and the job is always safe to rerun. Rewritten rows are enriched from the current catalog.
        """
        for table in (self.raw, self.table):
            self.warehouse.recover(table)
        target_month = month.replace(day=1)
        prev_month, next_month = (
            (target_month + timedelta(days=days)).replace(day=1) for days in (-1, 31)
        )
        event_time = F.col("event_time")
        start = utc_midnight(target_month)
        end = utc_midnight(next_month)
        in_month = F.coalesce((event_time >= start) & (event_time < end), F.lit(False))
        cutoff = shift_timestamp(end, REPEAT_GAP)
        corrected, out_of_month = (
            delivery.select(*EVENT_COLUMNS).filter(condition)
            for condition in (in_month, ~in_month)
        )
        quarantined = out_of_month.withColumn(MONTH, F.lit(str(target_month)))
        self.warehouse.replace_partitions(
            f"{self.raw}_set_aside", quarantined, MONTH, [target_month]
        )

        boundary_events = checkpoint(
            self._read(self.raw, prev_month, next_month).filter(
                event_time.between(shift_timestamp(start, -REPEAT_GAP), cutoff)
            )
        )
        recomputed = clean_and_enrich(
            corrected.union(boundary_events),
            self.warehouse.read(self.catalog),
            timed_only=True,
        )
        unchanged = self._read(self.table, next_month).filter(event_time > cutoff)
        self._store(
            self.table,
            recomputed.filter(event_time >= start).union(unchanged),
            [target_month, next_month],
        )
        self._store(self.raw, corrected, [target_month])

    def _read(self, table: str, *months: date) -> DataFrame:
        return (
            self.warehouse.read(table)
            .filter(F.col(MONTH).isin(*map(str, months)))
            .drop(MONTH)
        )

    def _store(self, table: str, df: DataFrame, months: list[date]) -> None:
        with_month = df.withColumn(
            MONTH, F.coalesce(utc_month("event_time").cast("string"), F.lit("untimed"))
        )
        self.warehouse.replace_partitions(
            table, rebalance_for_write(with_month, MONTH), MONTH, months
        )
