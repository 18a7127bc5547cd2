"""Tests for model accuracy on holdout periods, data leakage, and very small datasets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests import build
from tests.build import make_customer, make_event, make_order, make_return
from tests.compare import assert_same_rows, run_sql
from tillworks.models.churn import predict_churn
from tillworks.models.forecast import forecast_sales
from tillworks.models.recommendations import recommend
from tillworks.models.return_risk import predict_returns
from tillworks.models.segments import assign_segments, segment_customers
from tillworks.plans.cleaning import with_return_dates
from tillworks.queries import predictions
from tillworks.queries.statements import inline_dependencies

CUTOFF = date(2024, 7, 1)


@pytest.fixture
def archive(data_dir) -> str:
    return str(data_dir / "sf0.01")


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_churn_model_meets_auc_and_calibration_thresholds(spark, archive):
    scored = predictions.churn_model(spark, archive).toPandas()
    assert scored.customer_id.is_unique and scored.churn_probability.between(0, 1).all()
    assert area_under_curve(scored.churned, scored.churn_probability) >= 0.75
    assert scored.churn_probability.mean() == pytest.approx(
        scored.churned.mean(), abs=0.1
    )


def test_return_risk_model_meets_auc_and_calibration_thresholds(spark, archive):
    scored = predictions.return_risk_model(spark, archive).toPandas()
    assert scored.order_id.is_unique and scored.return_risk.between(0, 1).all()
    assert area_under_curve(scored.is_returned, scored.return_risk) >= 0.63
    assert scored.return_risk.mean() == pytest.approx(
        scored.is_returned.mean(), abs=0.04
    )


def test_within_segment_variance_is_at_most_half_of_total(spark, archive):
    segmented = predictions.customer_segments(spark, archive).toPandas()
    points = np.stack(segmented.features)
    segments = segmented.segment.to_numpy()
    assert points.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert points.std(axis=0) == pytest.approx(1)
    assert set(segments) == set(range(5))
    centroids = np.stack(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.9
    assert ((points - centroids[segments]) ** 2).sum() <= (points**2).sum() / 2


def test_recommendations_outperform_popularity_baseline(spark, archive):
    sql = inline_dependencies(
        "SELECT customer_id, product_id, order_date FROM accepted_orders"
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for customer, product, order_date in run_sql(archive, sql).fetchall():
        (train if order_date < predictions.LAST_QUARTER else holdout)[customer].add(
            product
        )
    for row in predictions.product_recommendations(spark, archive).collect():
        recommended[row.customer_id].add(row.product_id)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    ranked = sorted(buyer_counts, key=lambda product: (-buyer_counts[product], product))

    assert all(len(recommended[customer] - train[customer]) == 10 for customer in train)
    baseline = {
        customer: [product for product in ranked if product not in train[customer]][:10]
        for customer in train
    }
    hits = sum(
        not holdout[customer].isdisjoint(recommended[customer]) for customer in train
    )
    assert hits > sum(
        not holdout[customer].isdisjoint(baseline[customer]) for customer in train
    )


def make_history_records() -> dict[str, list[dict]]:
    rng = random.Random(4)
    days = [str(CUTOFF - timedelta(rng.randint(1, 180))) for _ in range(60)]
    orders = [
        make_order(f"O{i}", customer_id=f"C{i % 25}", order_date=days[i])
        for i in range(60)
    ]
    return {
        "customers": [make_customer(f"C{i}") for i in range(26)],
        "orders": [
            *orders,
            make_order("NEW", customer_id="C25", order_date=str(CUTOFF)),
        ],
        "returns": [make_return(f"O{i}", return_date=days[i]) for i in range(0, 60, 7)],
        "web_events": [make_event()],
    }


def test_churn_probabilities_ignore_data_on_or_after_cutoff(spark, warehouse):
    def predict(records):
        shop = build.shop(spark, **records)
        returns_df = with_return_dates(shop.returns)
        model_table = warehouse.table("model")
        scored_df = predict_churn(
            shop.sales, returns_df, shop.web_events, CUTOFF, 60, model_table
        )
        return scored_df.toPandas().set_index("customer_id").sort_index()

    records = make_history_records()
    before = predict(records)
    records["orders"] += [make_order("A", order_date=str(CUTOFF + timedelta(59)))]
    records["orders"] += [
        make_order("B", customer_id="C2", order_date=str(CUTOFF + timedelta(60)))
    ]
    records["returns"] += [
        make_return("O1", return_date=str(CUTOFF)),
        make_return("O2", return_date="soon"),
    ]
    records["web_events"] += [
        make_event(session="s2", at=timestamp)
        for timestamp in (f"{CUTOFF}T00:00:00", None)
    ]
    after = predict(records)

    assert len(before) == 25 and before.churned.all()
    assert list(after.index[~after.churned]) == ["C1"]
    assert list(after.churn_probability) == pytest.approx(
        list(before.churn_probability)
    )


def test_return_label_does_not_leak_into_risk_score(spark, warehouse):
    def predict(records):
        shop = build.shop(spark, **records)
        model_table = warehouse.table("model")
        scored_df = predict_returns(
            shop.orders, shop.returns, shop.products, CUTOFF, model_table
        )
        (prediction,) = scored_df.collect()
        return prediction

    records = make_history_records()
    not_returned = predict(records)
    returned = predict(records | {"returns": [*records["returns"], make_return("NEW")]})
    assert (not_returned.is_returned, returned.is_returned) == (False, True)
    assert returned.return_risk == pytest.approx(not_returned.return_risk)


def test_forecast_captures_weekly_seasonality_and_ignores_future_sales(
    spark, warehouse
):
    days = [CUTOFF - timedelta(days_ago) for days_ago in range(1, 141)]
    past_rows = [
        (day, "Low", 10.0)
        for day in days
        for _ in range(6 if day.weekday() == 5 else 2)
    ]
    future_rows = [(CUTOFF, "Low", 1e6), (CUTOFF, "High", 1e6)]
    schema = "order_date date, price_tier string, amount_usd double"
    sales_df = build.make_df(spark, schema, past_rows + future_rows)
    rows = sorted(
        forecast_sales(sales_df, CUTOFF, 7, warehouse.table("model")).collect()
    )
    assert [row.actual_usd for row in rows] == [1e6, 0, 0, 0, 0, 0, 0]
    assert [row.forecast_usd for row in rows] == pytest.approx(
        [20] * 5 + [60, 20], rel=0.02
    )


def test_recommendations_match_brute_force_scoring(spark, many_partitions):
    rng = random.Random(6)
    categories = {f"P{i:02}": [None, "a", "b"][i % 3] for i in range(30)}
    sizes = [30, 28, *(rng.randint(1, 8) for _ in range(40))]
    purchases = {
        f"C{i}": rng.sample(list(categories), size) for i, size in enumerate(sizes)
    }
    pairs = [(customer, item) for customer in purchases for item in purchases[customer]]
    buyer_counts = Counter(item for _, item in pairs)
    category_counts = Counter(categories[item] for _, item in pairs)

    def score(customer: str, item: str) -> float:
        affinity = sum(
            categories[other] == categories[item] for other in purchases[customer]
        )
        weight = buyer_counts[item] / len(pairs) + affinity * (
            buyer_counts[item] / category_counts[categories[item]]
        )
        return weight / (len(purchases[customer]) + 1)

    expected = []
    for customer in purchases:
        candidates = sorted(
            (-score(customer, item), item)
            for item in categories
            if item not in purchases[customer]
        )
        expected += [
            (customer, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(candidates[:5], 1)
        ]

    history_df = build.make_df(
        spark, "customer_id string, product_id string", pairs + pairs[:9]
    )
    product_rows = [(seq, *entry) for seq, entry in enumerate(categories.items())]
    products_df = build.make_df(
        spark, "seq long, product_id string, category string", product_rows
    )
    assert_same_rows(recommend(history_df, products_df, 5), expected)


def test_similar_customers_share_segment_and_new_customers_are_assigned(
    spark, warehouse
):
    schema = (
        "customer_id string, total_orders long, total_spend_usd double, return_rate double, "
        "days_since_last_order long, sessions_count long"
    )
    rows = [
        ("A", 1, -5.0, 0.1, 0, None),
        ("B", 1, 0.0, 0.1, 0, 0),
        ("C", 1, 0.0, 0.1, 30, 0),
    ]
    model_table = warehouse.table("model")
    a, b, c = sorted(
        segment_customers(build.make_df(spark, schema, rows), 5, model_table).collect()
    )
    assert a[1:] == b[1:] and a.segment != c.segment
    assert c.features == pytest.approx([0, 0, 0, 2**0.5, 0])
    new_customer_df = build.make_df(spark, schema, [("D", 9, 9.0, 0.9, 40, 9)])
    assert assign_segments(new_customer_df, model_table).first().segment == c.segment
