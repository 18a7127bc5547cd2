"""Test each streaming job on synthetic data, with a mid-batch failure and restart."""

from __future__ import annotations

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import build
from tests.build import make_customer, make_event, make_order, make_product, make_return
from tests.compare import assert_same_rows
from tests.stops import stop_before_committing
from tillworks import Shop
from tillworks.operators.rules import rejected_rows
from tillworks.sources.schemas import archived_schema
from tillworks.streaming.features import CustomerFeatures
from tillworks.streaming.job import StreamJob, read_landing
from tillworks.streaming.orders import DailyRevenue, OrderIntake, ReturnMatches
from tillworks.streaming.web_log import AbandonedCarts, WebLogIntake

BATCHES = {
    "orders": [
        [
            make_order("O1", amount="0.05"),
            make_order("o1"),
            make_order("O2", amount="x"),
            make_order(None),
        ],
        [
            make_order("O2"),
            make_order("O3", customer_id="C2", order_date="2020-01-01"),
            make_order(None),
        ],
        [
            make_order("O1"),
            make_order("O4", amount="0.05"),
            make_order("O5", customer_id="C3", product_id="P2"),
        ],
    ],
    "returns": [
        [
            make_return("O4", return_date="2024-04-03"),
            make_return("O9"),
            make_return(None),
        ],
        [
            make_return("O1", return_date="04/03/2024"),
            make_return("O2"),
            make_return("O1", return_date="soon"),
        ],
        [
            make_return("O1"),
            make_return("O4", return_date="2024-04-04"),
            make_return("O5", return_date="1/1/2024"),
        ],
    ],
    "web_events": [
        [
            make_event("add_to_cart", "late"),
            make_event("purchase", "early"),
            make_event("add_to_cart", "left"),
        ],
        [
            make_event("add_to_cart", "early"),
            make_event(session=None, customer_id="C2", at="NA"),
        ],
        [
            make_event("purchase", "late", at="2025-01-01T00:00:00"),
            make_event(
                "add_to_cart", "left", product_id="P9", at="2024-03-04T09:00:00"
            ),
            make_event(session="left", at=None),
        ],
    ],
}


def make_batches_with_seq(source: str) -> list[list[dict]]:
    rows = iter(build.with_seq(row for batch in BATCHES[source] for row in batch))
    return [[next(rows) for _ in batch] for batch in BATCHES[source]]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory) -> Path:
    landing_dir = tmp_path_factory.mktemp("landing")
    for source in BATCHES:
        (landing_dir / source).mkdir()
        for batch_number, batch in enumerate(make_batches_with_seq(source), 1):
            path = landing_dir / source / f"{batch_number}.parquet"
            pq.write_table(
                build.make_arrow_table(archived_schema(source), reversed(batch)), path
            )
            os.utime(path, (batch_number, batch_number))
    return landing_dir


@pytest.fixture(scope="module")
def whole(spark) -> Shop:
    """Return a Shop containing all the streamed rows as a single batch."""
    streamed = {source: sum(make_batches_with_seq(source), []) for source in BATCHES}
    products = [
        make_product(),
        make_product("P2", unit_price=1.0),
        make_product("P2", unit_price=2.0),
    ]
    customers = [make_customer(f"C{i}") for i in (1, 2, 3)]
    return build.shop(spark, products=products, customers=customers, **streamed)


def run_with_restart(job: StreamJob, landing_dir: Path, last_table: str) -> StreamJob:
    streams = {
        source: read_landing(job.spark, str(landing_dir), source, 1)
        for source in job.sources
    }
    with stop_before_committing(last_table, 1):
        job.catch_up(streams)
    job.catch_up(streams)
    return job


def test_order_ingestion(warehouse, landing, whole):
    job = run_with_restart(OrderIntake(warehouse, whole.master), landing, "orders")
    assert_same_rows(job.result(), whole.orders.select(job.result().columns))
    assert_same_rows(job.orders.quarantine(), rejected_rows(whole.judged("orders")))


def test_daily_revenue_rounds_only_the_final_total(warehouse, landing, whole):
    job = run_with_restart(
        DailyRevenue(warehouse, whole.master), landing, "daily_revenue"
    )
    expected = [
        (date(2024, 3, 4), "Medium", 2, 0.09),
        (date(2024, 3, 4), "Low", 2, 180.0),
        (date(2020, 1, 1), "Medium", 1, 90.0),
    ]
    assert_same_rows(job.result(), expected)


def test_returns_match_orders_regardless_of_arrival_order(warehouse, landing, whole):
    job = run_with_restart(
        ReturnMatches(warehouse, whole.master), landing, "waiting_returns"
    )
    matched_df = job.result().select("return_seq", "order_id", "lag_days")
    assert_same_rows(matched_df, [(10, "O4", 30), (40, "O1", 0), (70, "O1", 6)])
    assert_same_rows(job.waiting.read().select("order_id"), [("O9",)])


def test_web_log_ingestion(warehouse, landing, whole):
    job = run_with_restart(
        WebLogIntake(warehouse, whole.master), landing, "hourly_counts"
    )
    expected = [
        ("2024-03-04T09", 0, 1, 0, 0),
        ("2024-03-04T10", 4, 0, 3, 1),
        ("2025-01-01T00", 1, 0, 0, 1),
        ("unknown", 2, 0, 0, 0),
    ]
    assert_same_rows(job.result(), expected)
    assert_same_rows(job.events.read(), whole.judged("web_events"))


@pytest.mark.parametrize("kind", [WebLogIntake, OrderIntake])
def test_micro_batches_have_aqe_enabled_for_skew_joins(
    spark, warehouse, landing, whole, kind
):
    job = kind(warehouse, whole.master)
    aqe_settings = set()

    def record_aqe_settings(batch_id, batch):
        sessions = [df.sparkSession for df in batch.values()]
        aqe_settings.update(
            session.conf.get("spark.sql.adaptive.enabled") for session in sessions
        )

    job.apply = record_aqe_settings
    streams = {
        source: read_landing(spark, str(landing), source, 3) for source in job.sources
    }
    job.start(streams).awaitTermination()
    assert aqe_settings == {"true"}


def test_purchase_retracts_abandoned_cart_regardless_of_arrival_order(
    warehouse, landing
):
    job = run_with_restart(AbandonedCarts(warehouse), landing, "carts")
    initial_carts_df = (
        job.carts.read(before=1).filter("NOT withdrawn").select("session")
    )
    assert_same_rows(initial_carts_df, [("late",), ("left",)])
    expected = [("C1", "left", 2, datetime(2024, 3, 4, 9), datetime(2024, 3, 4, 10))]
    assert_same_rows(job.result(), expected)


def test_customer_features(warehouse, landing, whole):
    job = run_with_restart(
        CustomerFeatures(warehouse, whole.master), landing, "customer_totals"
    )
    as_of = date(2025, 1, 1)
    assert_same_rows(job.result(as_of), whole.feature_customers(as_of))


def test_state_store_defaults_to_rocksdb(spark, warehouse, landing, whole):
    spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    job = CustomerFeatures(warehouse, whole.master)
    streams = {
        source: read_landing(spark, str(landing), source, 3) for source in job.sources
    }
    query = job.start(streams)
    query.awaitTermination()
    order_state, session_state = query.lastProgress.stateOperators
    assert all(
        "rocksdbPutCount" in state.customMetrics
        for state in (order_state, session_state)
    )
    assert session_state.numRowsTotal == 4
