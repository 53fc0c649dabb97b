"""Test connected components, PageRank, recurring pairs and frequent itemsets against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, event, make_events_df, collect_rows, settings
from tillroll.analytics.affinity import find_frequent_itemsets
from tillroll.operators.graphs import connected_components, pagerank
from tillroll.operators.pairs import recurring_pairs
from tillroll.runtime import BROADCAST_BYTES, checkpoint_and_measure, create_small_frame


def test_connected_components_of_chain_star_and_cycle(spark, any_scale):
    chain = random.Random(2).sample(range(1_000, 2_000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(20, 60)),
        *[(-1, -2), (-2, -3), (-3, -1), (-1, -2)],
        (5, 5),
    ]
    components = [chain, [99, *range(20, 60)], [-1, -2, -3]]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert_rows(
        connected_components(create_small_frame(spark, edges, "a long, b long")),
        expected,
    )


def test_pagerank_matches_power_iteration(spark, any_scale):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 0, 2), (2, 3, 2), (4, 0, 1)]
    weights = np.zeros((6, 6))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.15 / 6 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    edges_df = create_small_frame(spark, edges, "source long, target long, weight long")
    ranks_df = pagerank(spark.range(6).toDF("node"), edges_df, iterations=7)
    assert dict(collect_rows(ranks_df)) == pytest.approx(
        dict(enumerate(scores)), rel=1e-12
    )


def test_pagerank_does_not_broadcast_scores_every_iteration(spark):
    cycle_df = spark.range(100).selectExpr(
        "id AS source", "(id + 1) % 100 AS target", "1 AS weight"
    )
    with settings(spark, {BROADCAST_BYTES.key: "15000"}), patch.object(
        F, "broadcast", wraps=F.broadcast
    ) as broadcast_spy:
        ranks_df = pagerank(spark.range(100).toDF("node"), cycle_df, iterations=5)
    assert (
        sum(
            checkpoint_and_measure(*call.args).size
            for call in broadcast_spy.call_args_list
        )
        <= 15_000
    )
    assert dict(collect_rows(ranks_df)) == pytest.approx(
        dict.fromkeys(range(100), 0.01), rel=1e-12
    )


@pytest.mark.parametrize("tile", [1, 4, 100])
@pytest.mark.parametrize(
    "largest", [(9, 15, 22), (28, 29, 30, 30)], ids=["unlike", "alike"]
)
def test_recurring_pairs_are_exact_for_any_large_group_threshold(
    spark, any_scale, tile, largest
):
    rng = random.Random(4)
    groups = [
        rng.sample(range(30), size) for size in [1, 2, 2, 3, 3, 3, 4, 4, 4, 5, *largest]
    ]
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    members_df = create_small_frame(
        spark,
        [(n, item) for n, items in enumerate(groups) for item in items],
        "group int, item int",
    )
    assert_rows(
        recurring_pairs(members_df, tile),
        [(*pair, count) for pair, count in pair_counts.items() if count > 1],
    )


def test_recurring_pairs_counts_large_group_without_generating_all_pairs(spark):
    # Expanding group -1 would generate five billion pairs. Each item is also in a singleton group, so none can be pruned.
    items_df = spark.range(100_000).toDF("item")
    members_df = (
        items_df.withColumn("group", F.lit(-1))
        .unionByName(items_df.withColumn("group", F.col("item")))
        .unionByName(
            create_small_frame(spark, [(3, -2), (4, -2)], "item long, group long")
        )
    )
    assert_rows(recurring_pairs(members_df), [(3, 4, 2)])


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(5)
    baskets = [
        rng.sample([-1, 2, 9, 10, 11, 100], rng.randint(1, 6)) for _ in range(40)
    ]
    subsets = (
        subset
        for items in baskets
        for size in range(2, 7)
        for subset in combinations(sorted(items), size)
    )
    expected = [
        (",".join(map(str, subset)), len(subset), count, count / 40)
        for subset, count in Counter(subsets).items()
        if count >= 10
    ]
    events = [
        event(None, "purchase", item, user=n)
        for n, items in enumerate(baskets)
        for item in items * 2
    ]
    assert {size for _, size, _, _ in expected} >= {2, 3, 4}
    assert_rows(
        find_frequent_itemsets(make_events_df(spark, events), min_baskets=3, one_in=4),
        expected,
    )


def test_large_basket_of_individually_frequent_items_is_not_expanded(spark):
    single_item_events = [
        event(0, "purchase", product, user=product, session=name)
        for product in range(100)
        for name in "bcde"
    ]
    large_basket_events = [event(0, "purchase", product) for product in range(100)]
    assert_rows(
        find_frequent_itemsets(
            make_events_df(spark, single_item_events + large_basket_events)
        ),
        [],
    )
