"""Check that each model beats a simple baseline on held-out data and returns valid output for edge cases."""

import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from tableprep.models.forecast import project_totals
from tableprep.plans import learning
from tableprep.plans.sales_sql import SALES
from tableprep.plans.sql_snippets import SESSION_EVENTS, sum_money, parse_timestamps_sql
from tests.odd_shop import generate_edge_case_shop
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    assert_rows,
    rows,
    write_tables,
)

SPLIT_BY_TIME = "if(created_at < '2024-01-01', 'train', 'test') AS data_split"
PURCHASES_SQL = f"""
SELECT o.user_id, l.product_id, min(o.created_at) < '2024-07-01' AS is_early
FROM order_items l JOIN {parse_timestamps_sql("shop_orders")} o ON o.id = l.order_id
WHERE o.created_at IS NOT NULL AND o.user_id IN (SELECT id FROM shop_users) AND product_id IN (SELECT id FROM products)
GROUP BY 1, 2
"""


@pytest.fixture(params=["odd", "sf0.1"])
def shop(request, odd_dir, data_root):
    """Return the data directory and whether the dataset is large enough to train a useful model."""
    return (
        (odd_dir, False)
        if request.param == "odd"
        else (str(data_root / request.param), True)
    )


def compute_auc(pdf, label_col):
    test = pdf[pdf.data_split == "test"]
    positives = test[label_col].sum()
    negatives = (~test[label_col]).sum()
    return (
        test.score.rank()[test[label_col]].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def test_cost_model(spark, shop):
    data_dir, is_large = shop
    prices = dict(
        query_duckdb(
            data_dir,
            "SELECT id, retail_price::DOUBLE FROM products WHERE retail_price IS NOT NULL",
        )
    )
    result = (
        learning.learn_product_cost(spark, data_dir).toPandas().astype({"cost": float})
    )
    assert sorted(result.id) == sorted(prices)
    assert result.predicted_cost.between(0, 1e9).all()
    if is_large:
        result["retail_price"] = result.id.map(prices)
        train, test = (
            result[result.data_split == split] for split in ("train", "test")
        )
        baseline = test.retail_price * train.cost.sum() / train.retail_price.sum()
        assert (test.predicted_cost - test.cost).abs().mean() <= 0.5 * (
            baseline - test.cost
        ).abs().mean()


def test_category_model(spark, shop):
    data_dir, is_large = shop
    result = learning.learn_product_category(spark, data_dir).toPandas()
    assert sorted(zip(result.id)) == sorted(
        query_duckdb(data_dir, "SELECT id FROM products")
    )
    assert set(result.predicted_category) <= set(
        result[result.data_split == "train"].category
    )
    if is_large:
        assert (result.predicted_category == result.category)[
            result.data_split == "test"
        ].mean() >= 0.8


@pytest.mark.parametrize(
    ("run", "altered"),
    [
        (learning.learn_product_cost, {"cost": Decimal(999)}),
        (learning.learn_product_category, {"category": "Leak"}),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, run, altered
):
    products = [
        row | altered if row["id"] % 5 == 0 else row
        for row in generate_edge_case_shop()["products"]
    ]
    before, after = (
        run(spark, data_dir)
        for data_dir in (odd_dir, write_tables(tmp_path, {"products": products}))
    )
    assert_rows(
        after.drop(*altered, "data_split"), rows(before.drop(*altered, "data_split"))
    )


def test_conversion_model(spark, shop):
    data_dir, is_large = shop
    result = learning.learn_session_conversion(spark, data_dir)
    sessions_sql = f"""
    SELECT session_id, {SPLIT_BY_TIME},
        bool_or(event_type IS NOT DISTINCT FROM 'purchase') OVER (PARTITION BY session_id) AS purchased
    FROM {SESSION_EVENTS} QUALIFY step = 1 AND created_at IS NOT NULL"""
    assert_matches_sql(result.drop("score"), data_dir, sessions_sql)
    scored_pdf = result.toPandas()
    assert scored_pdf.score.between(0, 1).all()
    if is_large:
        assert compute_auc(scored_pdf, "purchased") >= 0.72


def test_returns_model(spark, shop):
    data_dir, is_large = shop
    result = learning.learn_order_returns(spark, data_dir)
    delivered_orders_sql = f"""
    SELECT id AS order_id, {SPLIT_BY_TIME}, returned_at IS NOT NULL AS returned
    FROM {parse_timestamps_sql("shop_orders")} WHERE created_at IS NOT NULL AND delivered_at IS NOT NULL"""
    assert_matches_sql(result.drop("score"), data_dir, delivered_orders_sql)
    scored_pdf = result.toPandas()
    assert scored_pdf.score.between(0, 1).all()
    if is_large:
        assert compute_auc(scored_pdf, "returned") >= 0.62


def test_customer_segments(spark, shop):
    data_dir, is_large = shop
    result = learning.cluster_customers(spark, data_dir)
    rfm_sql = f"""
    SELECT o.user_id, (max(max(o.created_at::DATE)) OVER () - max(o.created_at::DATE))::INT AS recency_days,
        count(DISTINCT o.id) AS order_count, {sum_money("retail_price")} AS revenue
    FROM {parse_timestamps_sql("shop_orders")} o JOIN shop_users u ON u.id = o.user_id
    LEFT JOIN order_items l ON l.order_id = o.id LEFT JOIN products p ON p.id = l.product_id
    WHERE o.created_at IS NOT NULL AND o.status IS DISTINCT FROM 'Cancelled' GROUP BY o.user_id"""
    assert_matches_sql(result.drop("segment"), data_dir, rfm_sql)
    segments_pdf = result.toPandas()
    assert set(segments_pdf.segment) == set(range(5))
    if is_large:
        features = np.log1p(
            segments_pdf[["recency_days", "order_count", "revenue"]]
            .astype(float)
            .clip(lower=0)
        )
        features = (features - features.mean()) / features.std()
        within_cluster_sse = (
            ((features - features.groupby(segments_pdf.segment).transform("mean")) ** 2)
            .sum()
            .sum()
        )
        assert within_cluster_sse <= 0.45 * (features**2).sum().sum()


def test_recommendations(spark, shop):
    data_dir, is_large = shop
    purchases = {True: defaultdict(set), False: defaultdict(set)}
    for user, product, is_train in query_duckdb(data_dir, PURCHASES_SQL):
        purchases[is_train][user].add(product)
    catalogue = {
        product for (product,) in query_duckdb(data_dir, "SELECT id FROM products")
    }
    recommendations = defaultdict(list)
    for user, rank, product in rows(learning.recommend_products(spark, data_dir)):
        recommendations[user].append(product)
        assert rank == len(recommendations[user])
    assert recommendations.keys() == purchases[True].keys()
    assert all(
        len(products) == len((set(products) & catalogue) - purchases[True][user]) == 10
        for user, products in recommendations.items()
    )
    if is_large:
        buyer_counts = Counter(
            product for products in purchases[True].values() for product in products
        )
        popular_products = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )
        hits = baseline_hits = 0
        for user, purchased in purchases[True].items():
            baseline = [
                product
                for product in popular_products[: 10 + len(purchased)]
                if product not in purchased
            ][:10]
            hits += not purchases[False][user].isdisjoint(recommendations[user])
            baseline_hits += not purchases[False][user].isdisjoint(baseline)
        assert hits > baseline_hits


def test_recommends_remaining_products_when_user_purchased_most_of_catalogue(
    spark, tmp_path, tiny_blocks
):
    tables = {
        "products": [{"id": n, "category": f"c{n % 2}"} for n in range(1, 41)],
        "shop_users": [{"id": 1}],
        "shop_orders": [{"id": 1, "user_id": 1, "created_at": "2023-01-01 00:00:00"}],
        "order_items": [
            {"id": n, "order_id": 1, "product_id": n} for n in range(1, 38)
        ],
    }
    assert_rows(
        learning.recommend_products(spark, write_tables(tmp_path, tables)),
        [(1, 1, 38), (1, 2, 39), (1, 3, 40)],
    )


def test_forecast(spark, shop):
    data_dir, is_large = shop
    monthly_units_sql = f"SELECT state, strftime(created_at, '%Y-%m'), count(*) FROM {SALES} GROUP BY ALL"
    units = {
        (state, month): count
        for state, month, count in query_duckdb(data_dir, monthly_units_sql)
    }
    states = {
        state
        for state, month in units
        if state is not None and month and month < "2024-07"
    }
    result = rows(learning.forecast_state_sales(spark, data_dir))
    months = [f"2024-{month:02}" for month in range(7, 13)]
    assert [
        (state, f"{month:%Y-%m}", actual) for state, month, actual, _ in result
    ] == [
        (state, month, units.get((state, month), 0))
        for state in sorted(states)
        for month in months
    ]
    assert all(0 <= forecast < math.inf for *_, forecast in result)
    if is_large:
        baseline_error = sum(
            abs(actual - units.get((state, f"2023-{month:%m}"), 0))
            for state, month, actual, _ in result
        )
        assert (
            sum(abs(actual - forecast) for *_, actual, forecast in result)
            < baseline_error
        )


def test_forecast_is_robust_to_single_bulk_order(spark, tmp_path):
    orders = [
        {"id": n, "user_id": 1, "created_at": f"2024-0{1 + n % 6}-01 00:00:00"}
        for n in range(600)
    ]
    tables = {
        "products": [{"id": 1}],
        "shop_users": [{"id": 1, "country": "United States", "state": "North"}],
        "shop_orders": orders,
        "order_items": [
            {"id": n, "order_id": n if n < 600 else 0, "product_id": 1}
            for n in range(5_000)
        ],
    }
    forecasts = [
        row.forecast_units
        for row in learning.forecast_state_sales(
            spark, write_tables(tmp_path, tables)
        ).collect()
    ]
    assert forecasts == pytest.approx([100] * 6, rel=0.05)


def test_forecast_uses_all_units_when_large_orders_are_typical(spark, tmp_path):
    sizes = [400 + 2 * month for month in range(48)]
    orders = [
        {
            "id": n,
            "user_id": 1,
            "created_at": f"{2021 + n // 12}-{1 + n % 12:02}-15 00:00:00",
        }
        for n in range(48)
    ]
    item_order_ids = [
        order_id for order_id, size in enumerate(sizes) for _ in range(size)
    ]
    tables = {
        "products": [{"id": 1}],
        "shop_users": [{"id": 1, "country": "United States", "state": "North"}],
        "shop_orders": orders,
        "order_items": [
            {"id": n, "order_id": order_id, "product_id": 1}
            for n, order_id in enumerate(item_order_ids)
        ],
    }
    result = rows(learning.forecast_state_sales(spark, write_tables(tmp_path, tables)))
    assert [actual for *_, actual, _ in result] == sizes[42:]
    assert sum(abs(actual - forecast) for *_, actual, forecast in result) < 6 * 24 / 10


def test_project_totals_extrapolates_trend_and_seasonality():
    monthly_totals = {
        lag: (2 if lag <= 12 else 1) * (30 if lag % 12 == 11 else 10)
        for lag in range(1, 25)
    }
    assert project_totals(monthly_totals, 3) == pytest.approx([30, 90, 30])
    assert project_totals({1: 5, 3: 1}, 2) == [1, 1]
    assert project_totals(
        {lag: 9_000 if lag == 12 else 10 for lag in range(1, 37)}, 2
    ) == pytest.approx([10, 10])
    assert project_totals({}, 1) == [0]


def test_anomaly_detection_flags_only_crawlers_and_shared_account(spark, tmp_path):
    # Synthetic sessions: session ID -> (user ID, event count, seconds between events).
    sessions = {
        f"plain {n}": (100 + n // (1 + n % 2), 2 + n % 6, 20 + n % 40)
        for n in range(300)
    }
    sessions |= {f"kiosk {n}": (1, 3, 30) for n in range(150)}
    sessions |= {
        "long": (None, 900, 30),
        "fast": (None, 6, 0),
        "brief": (None, 4, 0),
        "double click": (None, 2, 0),
    }
    events = [
        {
            "session_id": session_id,
            "user_id": user_id,
            "created_at": f"2024-01-01 {seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}",
        }
        for session_id, (user_id, event_count, gap_seconds) in sessions.items()
        for seconds in (n * gap_seconds for n in range(event_count))
    ]
    data_dir = write_tables(
        tmp_path, {"web_events": [{"id": n, **event} for n, event in enumerate(events)]}
    )
    scored_df = learning.detect_unusual_sessions(spark, data_dir)
    assert scored_df.count() == len(sessions)
    assert_rows(
        scored_df.filter("is_unusual").select("session_id", "reason"),
        [
            *(("long", "many_events"), ("fast", "fast_pace"), ("brief", "fast_pace")),
            *((f"kiosk {n}", "shared_account") for n in range(150)),
        ],
    )
