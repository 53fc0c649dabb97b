"""Product catalogue deduplication and event enrichment.

A product's best record is the one with the most non-null attributes, with ties going to the earliest loaded.
Attributes from different records are never combined, as the records may describe different things.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.shop import count_non_null
from tillroll.operators.joins import join_on, lookup_after, lookup_by_popularity
from tillroll.operators.repeats import drop_repeats
from tillroll.runtime import checkpoint_and_measure
from tillroll.schemas import ATTRIBUTES, DELIVERY, EVENT_COLUMNS


def record_rank(
    attributes: Sequence[str] = ATTRIBUTES, order_by: Column | str = "seq"
) -> Column:
    """Build a sort key that puts the best record first in ascending order."""
    return F.struct(
        (len(attributes) - count_non_null(*attributes)).alias("missing"), order_by
    )


def best_records(
    catalog: DataFrame,
    key: str = "product_id",
    attributes: Sequence[str] = ATTRIBUTES,
    order_by: str = "seq",
) -> DataFrame:
    """Return the best record per non-null key, with its completeness ``score`` and the key's count of ``records``.

    If the catalogue has a ``delivery`` column, ties go to the earliest delivery, then to ``order_by`` within it.
    This is a plain aggregation, so each task emits one record per key, and it also works on streaming DataFrames.
    """
    rank = record_rank(
        attributes,
        F.struct(DELIVERY, order_by) if DELIVERY in catalog.columns else order_by,
    )
    record = F.struct(order_by, *attributes, count_non_null(*attributes).alias("score"))
    return (
        catalog.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min_by(record, rank).alias("best"), F.count("*").alias("records"))
        .select(key, "best.*", "records")
    )


def merge_best_records(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, replacing a record only if the new one is strictly more complete.

    Both inputs must have one record per product. Returns each product's selected attributes and score, the
    ``action`` (``inserted``, ``replaced`` or ``kept``) and the existing record as the struct ``old``.
    """
    record = F.struct(*ATTRIBUTES, "score")
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new["score"] > old["score"], "replaced")
        .otherwise("kept")
    )
    return (
        existing.select("product_id", record.alias("old"))
        .join(incoming.select("product_id", record.alias("new")), "product_id", "full")
        .withColumns(
            {"action": action, "winner": F.when(action == "kept", old).otherwise(new)}
        )
        .select("product_id", "winner.*", "action", "old")
    )


def best_attributes(
    catalog: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Select ``attributes`` from each product's best record. Records are always ranked on all three attributes."""
    return best_records(catalog).select("product_id", *attributes)


def enrich(
    events: DataFrame,
    catalog: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Enrich events with ``attributes`` from each product's best record, overwriting existing values.

    No events are dropped or duplicated; null or unmatched products get null attributes. If the catalogue is too
    large to broadcast, only events for less frequent products are shuffled. See ``lookup`` for ``skew_from``.
    """
    products = checkpoint_and_measure(best_attributes(catalog, attributes))
    return lookup_by_popularity(
        events.drop(*attributes), products, ["product_id"], skew_from
    )


def clean_and_enrich(
    events: DataFrame,
    catalog: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    timed_only: bool = False,
) -> DataFrame:
    """Deduplicate and enrich raw events, returning the six event columns followed by ``attributes``.

    Events are shuffled once regardless of catalogue size. Events without a timestamp go directly to the join, where
    adaptive execution can split skewed partitions.
    """
    events = events.select(*EVENT_COLUMNS)
    products = checkpoint_and_measure(best_attributes(catalog, attributes))
    enriched = lookup_after(
        partial(drop_repeats, timed_only=True), events, products, ["product_id"]
    )
    if timed_only:
        return enriched
    return enriched.unionByName(
        join_on(
            events.filter(F.isnull("event_time")),
            products.join_side,
            ["product_id"],
            "left",
        )
    )
