"""Tillroll turns an online shop's raw event logs into clean, analysis-ready tables on Apache Spark."""

from tillroll.operators.products import best_records, clean_and_enrich, enrich
from tillroll.operators.repeats import drop_repeats
from tillroll.plans.build import build_warehouse
from tillroll.runtime import start_session
from tillroll.sources.snapshot import Snapshot
from tillroll.sources.warehouse import Warehouse

__all__ = [
    "Snapshot",
    "Warehouse",
    "best_records",
    "build_warehouse",
    "clean_and_enrich",
    "drop_repeats",
    "enrich",
    "start_session",
]
