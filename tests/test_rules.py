"""Validation, pricing and features, on rows whose outcome is worked out by hand."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tests.build import (
    make_customer,
    make_event,
    make_order,
    make_product,
    make_return,
    make_rate_sheet,
    shop,
)
from tests.compare import assert_same_rows
from tests.shuffles import count_shuffled_rows
from tillworks import Settings
from tillworks.jobs.audit import get_rejected_rows
from tillworks.operators import joins
from tillworks.operators.rules import rejected_rows
from tillworks.plans import diagnostics, features, reports, sessions, validation
from tillworks.plans.shop import Shop

AS_OF = date(2024, 3, 14)


def collect_reject_reasons(judged) -> list[str | None]:
    return [row.reject_reason for row in judged.orderBy("seq").collect()]


def test_the_first_failing_rule_gives_an_order_its_reason(spark):
    faults = {
        "customer_id": ("C9", validation.UNKNOWN_CUSTOMER),
        "quantity": ("-1", "Quantity less than Zero"),
        "amount": ("-0.01", "amount is invalid"),
        "order_date": (" ", "invalid date"),
        "currency": ("XXX", "invalid currency"),
        "product_id": ("P9", "invalid product_id"),
    }
    names = list(faults)
    cases = [
        (
            make_order(f"O{step}", **{name: faults[name][0] for name in names[step:]}),
            faults[first][1],
        )
        for step, first in enumerate(names)
    ]
    cases += [
        (make_order(" o0\xa0"), "duplicate order_id"),
        (
            make_order("N/A", order_date=""),
            " Missing values in : order_id , order_date",
        ),
        (make_order(None), "duplicate order_id"),
        (
            make_order("A", customer_id=None),
            "customer_id not present in the customer table",
        ),
        (make_order("B", quantity="2.0", amount="x"), "quantity is invalid"),
        (make_order("C", amount=None), "amount is invalid"),
        (make_order("D", currency=None), "invalid currency"),
        (make_order("E", quantity=None, amount="1e3", currency=" eur "), None),
        (make_order(" ", quantity="0", amount="0"), None),
    ]
    small = shop(
        spark,
        orders=[row for row, _ in cases],
        customers=[make_customer(), make_customer(None)],
    )
    assert collect_reject_reasons(small.judged("orders")) == [
        reason for _, reason in cases
    ]
    assert_same_rows(small.rejects("orders"), rejected_rows(small.judged("orders")))
    assert_same_rows(
        small.fact_sales.select("order_id", "amount_usd"), [("E", 1080.0), ("", 0.0)]
    )


@pytest.mark.parametrize("filter_words", [1, joins._FILTER_WORDS])
def test_rejects_include_every_row_with_a_single_fault(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    keys = [
        {name: value}
        for name in ("customer_id", "product_id")
        for value in ("X9", None)
    ]
    faults = [
        *keys,
        {"currency": "XXX"},
        {"quantity": "-1"},
        {"amount": "x"},
        {"order_date": None},
    ]
    orders = [make_order(f"F{number}", **fault) for number, fault in enumerate(faults)]
    orders += [make_order("O1"), make_order("O2"), make_order(" o1"), make_order(None)]
    small = shop(
        spark,
        orders=orders,
        web_events=[make_event(), *(make_event(**fault) for fault in keys)],
    )
    for source, count in [("orders", len(faults) + 2), ("web_events", len(keys))]:
        found = small.rejects(source).orderBy("seq").collect()
        assert len(found) == count
        assert found == rejected_rows(small.judged(source)).orderBy("seq").collect()


@pytest.mark.parametrize(
    ("source", "most"), [("orders", 22_000), ("web_events", 2_000)]
)
def test_rows_that_pass_are_not_shuffled_to_find_the_rejects(
    spark, configure, source, most
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sources = dict(
        shop(spark, orders=[make_order()], web_events=[make_event()]).sources
    )
    varied = spark.range(20_000).selectExpr(
        "id AS seq",
        "concat('O', id) AS order_id",
        "if(id % 200 = 7, 'C9', 'C1') AS customer_id",
    )
    fixed = sources[source].drop(*varied.columns).hint("broadcast")
    sources[source] = varied.crossJoin(fixed).select(*sources[source].columns)
    rows, shuffled = count_shuffled_rows(
        spark, get_rejected_rows(Shop(sources), source).collect
    )
    assert sorted(row.row_number for row in rows) == list(range(7, 20_000, 200))
    assert 0 < shuffled < most


def test_a_rejected_product_takes_its_orders_and_events_along(spark):
    small = shop(
        spark,
        exchange_rates=[
            make_rate_sheet("2024-02-01", USD=1.0, NOK=None),
            make_rate_sheet("2024-01-01", NOK=0.1),
        ],
        products=[make_product(currency="NOK"), make_product("null", currency="XXX")],
        orders=[make_order()],
        web_events=[
            make_event(),
            make_event(product_id=None),
            make_event(customer_id=None),
        ],
    )
    expected = ["invalid currency", " Missing values in : product_id"]
    assert collect_reject_reasons(small.judged("products")) == expected
    assert collect_reject_reasons(small.judged("orders")) == [
        validation.UNKNOWN_PRODUCT
    ]
    expected = [
        validation.UNKNOWN_PRODUCT,
        validation.UNKNOWN_PRODUCT,
        validation.UNKNOWN_CUSTOMER,
    ]
    assert collect_reject_reasons(small.judged("web_events")) == expected


def test_only_repeated_products_multiply_sales_and_repeated_customers_multiply_countries(
    spark,
):
    small = shop(
        spark,
        orders=[make_order(amount="1000", currency="INR")],
        products=[
            make_product(unit_price=384.61, currency="INR"),
            make_product(unit_price=-1.0),
        ],
        customers=[make_customer(), make_customer(), make_customer(country="France")],
        returns=[make_return(), make_return(" o1")],
    )
    sold = small.fact_sales.select(
        "amount_usd", "price_tier", "net_revenue", "is_returned"
    )
    assert_same_rows(sold, [(12.0, "High", 900.0, True), (12.0, "Low", 900.0, True)])
    figures = reports.metrics_with_country(small.sales, small.customers)
    assert reports.revenue_by_country(figures).collect() == [
        ("UK", 3600.0),
        (None, 1800.0),
    ]


def test_an_amount_between_two_list_prices_is_not_mispriced(spark):
    amounts = ["94", "96", "110", "126", "127"]
    orders = [make_order(amount, quantity="2", amount=amount) for amount in amounts]
    orders += [
        make_order("A", quantity=None),
        make_order("B", product_id="P2"),
        make_order("C", quantity="0"),
    ]
    products = [
        make_product(),
        make_product(unit_price=60.0),
        make_product("P2", unit_price=None),
    ]
    small = shop(spark, orders=orders, products=products)
    gaps = diagnostics.find_mispriced_orders(small.orders, small.master, 0.05).select(
        "order_id", "gap_usd"
    )
    assert_same_rows(gaps, [("94", -6.0), ("127", 7.0), ("C", 100.0)])


def test_settings_change_the_rules(spark, tmp_path):
    overrides = {
        "required_columns": {"orders": ["quantity"]},
        "countries": {"france": "France"},
        "date_layouts": ["%d.%m.%Y"],
        "discount_percent": 50,
        "revenue_base": "amount_usd",
        "tier_base": "unit_price_usd",
    }
    (tmp_path / "rules.json").write_text(json.dumps(overrides))
    small = shop(
        spark,
        Settings.from_file(str(tmp_path / "rules.json")),
        orders=[
            make_order(amount="1000", currency="INR", order_date="4.3.2024"),
            make_order("O2", quantity=""),
        ],
        products=[make_product(unit_price=384.61, currency="INR")],
        customers=[make_customer(country=" FRANCE", email="")],
    )
    assert collect_reject_reasons(small.judged("orders")) == [
        None,
        " Missing values in : quantity",
    ]
    assert_same_rows(
        small.fact_sales.select("price_tier", "net_revenue"), [("Low", 6.0)]
    )
    expected = [("C1", "Ada Vex", True, "Lum", "France", False, "2023-01-01")]
    assert_same_rows(small.dim_customers, expected)


@pytest.mark.parametrize(
    "mistake",
    [{"revenue_base": "price"}, {"letter_case": {"camel": []}}, {"high_tier_from": 1}],
)
def test_impossible_settings_are_refused(mistake):
    with pytest.raises(ValueError):
        Settings(**mistake)


def test_features_tell_no_events_from_events_without_a_session(spark):
    orders = [make_order(f"O{number}") for number in range(8)]
    orders += [
        make_order("A", customer_id="C2", order_date="2024-03-15"),
        make_order("B", customer_id="C3"),
    ]
    events = [
        make_event("add_to_cart"),
        make_event("remove_from_cart"),
        make_event("remove_from_cart", "S1"),
    ]
    events += [make_event("add_to_cart", None, "C2"), make_event(customer_id="C4")]
    events += [make_event(customer_id="C3", product_id="P9")]
    customers = [make_customer(f"C{number}") for number in range(1, 5)]
    small = shop(
        spark,
        orders=orders,
        web_events=events,
        customers=customers,
        returns=[make_return()],
    )
    expected = [
        ("C1", 8, 800.0, 100.0, 0.12, 10, 2, 2.0),
        ("C2", 1, 100.0, 100.0, 0.0, -1, 0, None),
        ("C3", 1, 100.0, 100.0, 0.0, 10, None, None),
    ]
    actual = features.customer_features_with_cart(small.sales, small.web_events, AS_OF)
    assert_same_rows(actual, expected)


def test_the_two_meanings_of_abandoned(spark):
    bought = [
        make_event(kind, "bought")
        for kind in ("PURCHASE", "add_to_cart", "remove_from_cart")
    ]
    log = [
        *bought,
        make_event("add_to_cart", "left"),
        make_event(None, ""),
        make_event("add_to_cart", None),
    ]
    events = shop(spark, web_events=log).cleaned("web_events")
    by_purchase = sessions.visit_funnel(events).select("session", "abandoned")
    assert_same_rows(by_purchase, [("bought", False), ("left", True), ("", False)])
    by_removal = sessions.visit_removals(events).select("session", "abandoned")
    assert_same_rows(by_removal, [("bought", True), ("left", False), ("", False)])


def test_reports_are_presented_in_order(spark):
    orders = [
        make_order(),
        make_order("O2", product_id="P2", amount="5", order_date="2024-03-05"),
    ]
    small = shop(
        spark,
        orders=orders,
        products=[make_product(), make_product("P2", unit_price=None)],
    )
    figures = reports.to_metrics(small.sales)
    assert reports.revenue_by_tier(figures).collect() == [
        ("High", 4.5),
        ("Medium", 90.0),
    ]
    assert [row.revenue for row in reports.revenue_over_time(figures).collect()] == [
        90.0,
        4.5,
    ]


def test_headline_figures_are_null_without_sales(spark):
    empty = shop(spark)
    expected = [
        ("total_revenue", "all", None, None),
        ("return_rate", "all", None, None),
    ]
    assert_same_rows(reports.report_lines(empty.sales, empty.customers), expected)
