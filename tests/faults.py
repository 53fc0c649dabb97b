"""Fault injection helpers that simulate a job crash at a chosen step and the loss of executor shuffle files."""

from __future__ import annotations

import random
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count

from pyspark.sql import SparkSession

from tillroll.sources.metastore import Metastore
from tillroll.sources.warehouse import Warehouse

_MUTATING_METHODS = "create insert rename drop set_properties add_partitions move_partition drop_partition".split()


class Crash(BaseException):
    """Simulates a killed process. Extends BaseException to bypass the cleanup handlers for ordinary errors."""


def make_crashing_warehouse(warehouse: Warehouse, crash_after: int) -> Warehouse:
    """Reopen the warehouse as a new run in which every metastore mutation after the first ``crash_after`` crashes."""
    metastore = Metastore(warehouse.spark, warehouse.database)
    mutation_counter = count()

    def inject_crash(method):
        def wrapper(*args, **kwargs):
            if next(mutation_counter) >= crash_after:
                raise Crash
            return method(*args, **kwargs)

        return wrapper

    for name in _MUTATING_METHODS:
        setattr(metastore, name, inject_crash(getattr(metastore, name)))
    return Warehouse(metastore, warehouse.database_id)


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[set[int]]:
    """Remove one map output from each shuffle as it completes, forcing Spark to recompute it.

    Yields the ids of the affected shuffles.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    rng = random.Random(0)
    stop_event = threading.Event()
    affected_ids = set()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def remove_map_outputs(preexisting_ids: set[int]) -> None:
        while not stop_event.wait(0.002):
            for shuffle_id in get_shuffle_ids() - preexisting_ids - affected_ids:
                status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    if num_outputs := status.get().numAvailableMapOutputs():
                        status.get().removeMapOutput(
                            rng.randrange(num_outputs), shuffle_server_id
                        )
                    affected_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(remove_map_outputs, get_shuffle_ids())
        try:
            yield affected_ids
        finally:
            stop_event.set()
            future.result()
