"""Tests for model accuracy on holdout data, future data leakage, and handling of edge-case and empty input."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows,
    make_catalog_df,
    event,
    make_events_df,
    collect_rows,
    snapshot_folder,
    fetch_sql_rows,
)
from tillroll import Snapshot
from tillroll.analytics.sql import BUYER_MEASURES
from tillroll.functions.times import utc_midnight
from tillroll.models import (
    conversion,
    demand,
    departments,
    queries,
    recommendations,
    segments,
)
from tillroll.models.queries import HOLDOUT_START
from tillroll.operators.sql import DAY, best, cleaned, enriched

MODELS = [
    queries.buyer_segments,
    queries.cart_purchase_model,
    queries.product_recommendations,
    queries.infer_missing_departments,
    queries.demand_forecast,
]
HOLDOUT_FILTER = f"{DAY} >= DATE '{HOLDOUT_START}'"
DEPARTMENT = "nullif(split_part(category_code, '.', 1), '')"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def shop(request):
    return snapshot_folder(request.param)


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty_snapshot, model):
    assert_rows(model(spark, empty_snapshot), [])


def test_segments_have_low_within_cluster_variance(spark, shop):
    result = queries.buyer_segments(spark, shop)
    assert_matches_sql(result.drop("segment"), BUYER_MEASURES, shop)
    buyers = result.toArrow().to_pandas()
    features = np.log1p(buyers[list(segments.RFM_COLUMNS)].astype(float).clip(lower=0))
    features /= features.std()
    centroids = features.groupby(buyers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.98
    assert (
        squared_distances[buyers.index, buyers.segment].sum()
        <= 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    ("prices", "used"), [(["2.00"] * 3, 1), (["2.00", "2.00", "-1.00"], 2)]
)
def test_handles_fewer_distinct_buyer_profiles_than_segments(spark, prices, used):
    events_df = make_events_df(
        spark,
        [event(0, "purchase", price=price, user=n) for n, price in enumerate(prices)],
    )
    assert (
        len({row[-1] for row in collect_rows(segments.buyer_segments(events_df))})
        == used
    )


CART_EXAMPLES_SQL = f"""
SELECT user_id, user_session, product_id, min(event_time) FILTER (event_type = 'cart') AS cart_time,
       coalesce(max(event_time) FILTER (event_type = 'purchase') >= cart_time, false) AS purchased
FROM shop_events
WHERE user_id IS NOT NULL AND user_session IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2, 3
HAVING bool_and({HOLDOUT_FILTER}) FILTER (event_type = 'cart')
"""


def test_cart_purchase_model_meets_minimum_auc(spark, shop):
    result = queries.cart_purchase_model(spark, shop)
    assert_matches_sql(result.drop("probability"), CART_EXAMPLES_SQL, shop)
    predictions = result.toArrow().to_pandas()
    n_pos = predictions.purchased.sum()
    n_neg = (~predictions.purchased).sum()
    auc = (
        predictions.probability.rank()[predictions.purchased].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.6


def test_edge_case_carts_get_valid_probabilities(spark, odd_snapshot, any_scale):
    result = queries.cart_purchase_model(spark, odd_snapshot)
    assert_matches_sql(
        result.where(F.col("probability").between(0, 1)).drop("probability"),
        CART_EXAMPLES_SQL,
        odd_snapshot,
    )


def test_cart_probabilities_do_not_leak_future_events(spark):
    events_df = Snapshot(spark, snapshot_folder("sf0.01")).events
    cutoff = utc_midnight(date(2025, 2, 9)) + F.expr("INTERVAL 12 HOURS")
    cutoff_scores, full_scores = (
        {
            row[:4]: row[-1]
            for row in collect_rows(
                conversion.cart_purchase_probabilities(input_df, HOLDOUT_START)
            )
        }
        for input_df in (events_df.where(F.col("event_time") < cutoff), events_df)
    )
    assert len(cutoff_scores) > 100
    assert cutoff_scores == pytest.approx(
        {cart_key: full_scores[cart_key] for cart_key in cutoff_scores}
    )


def choices(folder, held_out):
    """Return each user's carted or purchased products, with the distinct day count and latest event time of each."""
    interactions = defaultdict(dict)
    for user, product, day_count, last_event_time in fetch_sql_rows(
        f"""
        SELECT user_id, product_id, count(DISTINCT {DAY}), max(event_time) FROM shop_events
        WHERE event_type IN ('cart', 'purchase') AND user_id IS NOT NULL AND product_id IS NOT NULL
          AND ({HOLDOUT_FILTER}) = {held_out}
        GROUP BY 1, 2
        """,
        folder,
    ):
        interactions[user][product] = (day_count, last_event_time, product)
    return interactions


def test_recommendations_approach_bestseller_hit_rate_with_higher_coverage(spark, shop):
    train = choices(shop, held_out=False)
    holdout = choices(shop, held_out=True)
    popularity = Counter(product for products in train.values() for product in products)
    bestsellers = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline = [
        (user, product)
        for user, history in train.items()
        for product in [
            product
            for product in bestsellers[: len(history) + 10]
            if product not in history
        ][:10]
    ]
    recommended = [
        (user, product)
        for user, _, product, _ in collect_rows(
            queries.product_recommendations(spark, shop)
        )
    ]

    def count_hits(pairs):
        return sum(product in holdout[user] for user, product in pairs)

    assert len(set(recommended)) == len(baseline)
    assert count_hits(recommended) >= 0.9 * count_hits(baseline)
    assert len({product for _, product in recommended}) >= 4 * len(
        {product for _, product in baseline}
    )


@pytest.mark.parametrize("odd", [False, True])
def test_recommendations_match_brute_force_top_k(spark, odd_snapshot, any_scale, odd):
    folder = odd_snapshot if odd else snapshot_folder("sf0.001")
    train = choices(folder, held_out=False)
    top_product = {
        user: max(history, key=history.get) for user, history in train.items()
    }
    popularity = Counter(product for history in train.values() for product in history)
    prior_weight = recommendations.AVERAGE_SHOPPERS / len(train)
    expected = []
    for user, history in train.items():
        peer_counts = Counter(
            product
            for peer in train
            if top_product[peer] == top_product[user]
            for product in train[peer]
        )
        ranked = sorted(
            (-(peer_counts[product] + popularity[product] * prior_weight), product)
            for product in popularity.keys() - history
        )
        expected += [
            (user, rank, product, -neg_score)
            for rank, (neg_score, product) in enumerate(ranked[:10], start=1)
        ]
    assert expected
    assert_rows(queries.product_recommendations(spark, folder), expected)


def test_inferred_departments_agree_with_later_catalog_records(spark, shop):
    result = queries.infer_missing_departments(spark, shop)
    labels_sql = f"(SELECT product_id, {DEPARTMENT} AS later_department FROM {best('catalog_additions')})"
    products_sql = f"SELECT product_id, later_department FROM {best()} LEFT JOIN {labels_sql} USING (product_id)"
    assert_matches_sql(
        result.select("product_id", "later_department"),
        f"{products_sql} WHERE {DEPARTMENT} IS NULL",
        shop,
    )
    rows = collect_rows(result)
    assert all(predicted and 0 < confidence < 1 for _, predicted, confidence, _ in rows)
    assert (
        np.mean([predicted == actual for _, predicted, _, actual in rows if actual])
        >= 0.8
    )


def test_department_inference_uses_most_confident_feature_or_majority_class(
    spark, any_scale
):
    labeled = [(None, 1, "toys.x", "mixed")] * 3 + [(None, 2, "pets", None)] * 36
    unlabeled = [(1, 1, None, "mixed"), (2, None, "", None), (3, 9, ".x", "new")]
    assert_rows(
        departments.infer_departments(make_catalog_df(spark, labeled + unlabeled)),
        [(1, "toys", 0.75), (2, "pets", 0.9), (3, "pets", 0.9)],
    )
    assert_rows(
        departments.infer_departments(make_catalog_df(spark, unlabeled[:1])),
        [(1, None, 0.0)],
    )


@pytest.mark.parametrize(("scale", "error_ratio"), [("sf0.01", 1.05), ("sf0.1", 0.9)])
def test_forecast_error_relative_to_daily_mean_baseline(spark, scale, error_ratio):
    folder = snapshot_folder(scale)
    sales = fetch_sql_rows(
        f"""
        SELECT {DEPARTMENT} AS department, {DAY} AS day, count(*) FROM {enriched(cleaned())}
        WHERE event_type = 'purchase' AND department IS NOT NULL AND day IS NOT NULL GROUP BY ALL
        """,
        folder,
    )
    daily_sales = {(department, day): count for department, day, count in sales}
    train_totals = Counter()
    for department, day, count in sales:
        if day < HOLDOUT_START:
            train_totals[department] += count
    train_days = (HOLDOUT_START - min(day for _, day in daily_sales)).days

    rows = collect_rows(queries.demand_forecast(spark, folder))
    expected_keys = [
        (department, date(2025, 2, day))
        for department in train_totals
        for day in range(1, 29)
    ]
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, daily_sales.get(key, 0)) for key in expected_keys
    )
    total_abs_error = sum(abs(actual - forecast) for _, _, actual, forecast in rows)
    assert total_abs_error <= error_ratio * sum(
        abs(actual - train_totals[department] / train_days)
        for department, _, actual, _ in rows
    )


def test_forecast_from_one_day_of_history_covers_all_weekdays_without_leakage(spark):
    events = [
        event(0, "purchase", user=1),
        event(0, "purchase", user=2),
        event(60, "purchase"),
    ]
    catalog_df = make_catalog_df(spark, [(10, 1, "a.b", None)])
    forecast_df = demand.forecast_demand(
        make_events_df(spark, events), catalog_df, date(2024, 11, 1)
    )
    assert_rows(
        forecast_df,
        [("a", date(2024, 11, day), int(day == 1), 2.0) for day in range(1, 31)],
    )


@pytest.mark.parametrize(
    ("sold_by_days_ago", "expected"),
    [
        pytest.param(
            dict.fromkeys(range(28), 3) | {11_000: 1},
            3.0,
            id="ignores a misdated purchase",
        ),
        pytest.param(
            dict.fromkeys(range(300, 328), 3), 3.0, id="uses history of any age"
        ),
        pytest.param(
            {day: 1 if day < 210 else 3 for day in range(420)},
            2.0,
            id="is moved by old history",
        ),
        pytest.param(
            dict.fromkeys(range(0, 200, 4), 1), 0.25, id="counts days without sales"
        ),
    ],
)
def test_forecast_handles_misdated_old_and_sparse_history(
    spark, sold_by_days_ago, expected
):
    events = [
        event(-86_400 * days_ago, "purchase", user=n)
        for days_ago, units in sold_by_days_ago.items()
        for n in range(units)
    ]
    catalog_df = make_catalog_df(spark, [(10, 1, "a.b", None)])
    forecast_df = demand.forecast_demand(
        make_events_df(spark, events), catalog_df, date(2024, 11, 1)
    )
    assert_rows(forecast_df.select("forecast"), [(expected,)] * 30)
