"""Plain Python reference implementations of the cleaning and enrichment rules, used to verify the Spark versions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from tests.support import Event


def deduplicate_events(
    events: Sequence[Event], max_gap: timedelta = timedelta(seconds=1)
) -> list[Event]:
    """Drop events that occur within ``max_gap`` after an event that is identical apart from time and price."""

    def sort_key(index: int) -> tuple:
        return (
            events[index].event_time,
            events[index].price is None,
            events[index].price or 0,
            index,
        )

    def is_duplicate_of(index: int, other_index: int) -> bool:
        event, other = events[index], events[other_index]
        return (
            event._replace(event_time=None, price=None)
            == other._replace(event_time=None, price=None)
            and None not in (event.event_time, other.event_time)
            and sort_key(other_index) < sort_key(index)
            and event.event_time - other.event_time <= max_gap
        )

    indices = range(len(events))
    return [
        events[i] for i in indices if not any(is_duplicate_of(i, j) for j in indices)
    ]


def get_best_attributes(records: Sequence[tuple]) -> dict[int, tuple]:
    """Map each product id to the attributes of its first record with the fewest nulls.

    ``records`` are (product_id, attribute, ...) tuples in load order.
    """
    product_ids = {record[0] for record in records} - {None}
    return {
        product_id: min(
            (record[1:] for record in records if record[0] == product_id),
            key=lambda row: row.count(None),
        )
        for product_id in product_ids
    }


def enrich_events(events: Sequence[Event], records: Sequence[tuple]) -> list[tuple]:
    attributes_by_product = get_best_attributes(records)
    return [
        (*event, *attributes_by_product.get(event.product_id, (None, None, None)))
        for event in events
    ]
