"""Product affinity analysis: market basket analysis and PageRank over product views.

A basket is the set of products that a known user bought in one session.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.shop import PURCHASE, VIEW, all_not_null, is_event_type
from tillroll.operators.graphs import pagerank
from tillroll.operators.joins import lookup
from tillroll.operators.ordered import with_ordered_scans, previous
from tillroll.operators.pairs import recurring_pairs
from tillroll.runtime import checkpoint
from tillroll.schemas import JOURNEY_KEY, SESSION_KEY


def find_copurchased_pairs(events: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with lift and confidence in both directions."""
    basket_items, basket_count = _build_baskets(events)
    item_counts = checkpoint(
        basket_items.groupBy("item").agg(F.count("*").cast("double"))
    )
    pairs = recurring_pairs(basket_items)
    for side in ("a", "b"):
        items = basket_items.withColumnRenamed("item", side)
        pairs = lookup(
            pairs,
            item_counts.toDF(side, f"holding_{side}"),
            [side],
            "inner",
            skew_from=items,
        )
    pair_count = F.col("groups")
    return pairs.select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        pair_count.alias("baskets"),
        (pair_count / F.col("holding_a")).alias("confidence_ab"),
        (pair_count / F.col("holding_b")).alias("confidence_ba"),
        (
            pair_count * float(basket_count) / (F.col("holding_a") * F.col("holding_b"))
        ).alias("lift"),
    )


def find_frequent_itemsets(
    events: DataFrame, min_baskets: int = 5, one_in: int = 2_000
) -> DataFrame:
    """Return itemsets of two or more products in at least ``min_baskets`` baskets, with support >= ``1 / one_in``.

    Infrequent products are pruned before baskets are collected. The number of frequent products is at most
    ``one_in`` times the mean basket size, so even a basket containing the whole catalog is small when it
    reaches FP-growth.
    """
    basket_items, basket_count = _build_baskets(events)
    min_count = max(min_baskets, math.ceil(basket_count / one_in))
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_count)
        .select("item")
    )
    baskets = checkpoint(
        lookup(basket_items, frequent_items, ["item"], "semi")
        .groupBy("group")
        .agg(F.collect_list("item").alias("items"))
        .filter(F.size("items") > 1)
        .select("items")
    )
    remaining_count = baskets.count()
    if remaining_count < min_count:
        baskets = baskets.limit(0)
    # FP-growth converts minSupport back to a count; subtracting 0.5 keeps that count exact after rounding.
    min_support = (min_count - 0.5) / max(remaining_count, min_count)
    num_partitions = max(
        baskets.rdd.getNumPartitions(),
        events.sparkSession.sparkContext.defaultParallelism,
    )
    itemsets = (
        FPGrowth(itemsCol="items", minSupport=min_support, numPartitions=num_partitions)
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.filter(F.size("items") > 1).select(
        F.array_join(F.sort_array("items").cast("array<string>"), ",").alias(
            "product_ids"
        ),
        F.size("items").alias("set_size"),
        F.col("freq").alias("baskets"),
        (F.col("freq") / max(basket_count, 1)).alias("support"),
    )


def compute_product_pagerank(events: DataFrame) -> DataFrame:
    """Compute PageRank for viewed products, using consecutive views of different products in a session as edges."""
    columns = [*JOURNEY_KEY, "event_time"]
    views = checkpoint(
        events.filter(is_event_type(VIEW) & all_not_null(*columns))
        .select(*columns)
        .distinct()
    )
    product = F.col("product_id")
    edges = (
        with_ordered_scans(
            views, SESSION_KEY, ["event_time", "product_id"], source=previous(product)
        )
        .filter(F.col("source") != product)
        .groupBy("source", product.alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    return pagerank(
        views.select(product.alias("node")).distinct(), edges
    ).withColumnRenamed("node", "product_id")


def _build_baskets(events: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame with one row per basket (``group``) and product (``item``), and the basket count."""
    purchases = (
        events.filter(is_event_type(PURCHASE) & all_not_null(*JOURNEY_KEY))
        .select(*JOURNEY_KEY)
        .distinct()
    )
    basket_items = checkpoint(
        purchases.select(
            F.struct(*SESSION_KEY).alias("group"), F.col("product_id").alias("item")
        )
    )
    return basket_items, basket_items.select("group").distinct().count()
