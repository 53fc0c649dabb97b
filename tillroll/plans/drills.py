"""Fault injection: crash a job between staging and publishing to verify that a rerun recovers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import count

from tillroll.sources.warehouse import Warehouse


class _SimulatedCrash(Exception):
    pass


@dataclass
class _CrashingWarehouse(Warehouse):
    allowed: int = 0
    attempts: Iterator[int] = field(default_factory=count)

    def publish(self, name: str, add: bool = False) -> None:
        if next(self.attempts) >= self.allowed:
            raise _SimulatedCrash(name)
        super().publish(name, add)


def run_until_crash(
    job: Callable[[Warehouse], object], warehouse: Warehouse, publications: int
) -> bool:
    """Let ``job`` publish ``publications`` tables, then simulate a crash with the next one staged but unpublished.

    As in a real crash, no cleanup runs and all in-memory state is lost. Returns True if the job reached the
    crash point.
    """
    try:
        job(
            _CrashingWarehouse(
                warehouse.metastore, warehouse.database_id, allowed=publications
            )
        )
    except _SimulatedCrash:
        return True
    return False
