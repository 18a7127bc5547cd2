"""End-to-end batch job tests, including failure recovery and reruns. All records are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tests import build
from tests.build import (
    make_customer,
    make_customer_edit,
    make_event,
    make_order,
    make_product,
    make_return,
    make_rate_sheet,
)
from tests.compare import assert_same_rows
from tests.stops import stop_before_committing
from tillworks import Shop, cli
from tillworks.jobs import maintenance
from tillworks.jobs.audit import (
    read_reject_log,
    run_reject_audit,
    write_quarantine_tables,
)
from tillworks.jobs.customer_edits import CustomerCdcTable
from tillworks.jobs.incremental import IncrementalSales
from tillworks.jobs.maintenance import Delete, Update
from tillworks.jobs.replay import QUARANTINE_TABLE, RECOVERED_TABLE, replay_orders
from tillworks.jobs.restatement import RestatedSales
from tillworks.jobs.snapshots import backfill_features
from tillworks.plans import validation
from tillworks.plans.edits import clean_edits, build_scd2_history
from tillworks.queries import quality, upkeep

AS_OF = date(2024, 3, 14)

RECORDS = {
    "orders": [
        make_order(amount="2000.05"),
        make_order("O1"),
        make_order("O2", customer_id="C2", amount="10"),
    ],
    "customers": [make_customer(), make_customer("C2", "atlantis")],
    "returns": [make_return("O2"), make_return(None, reason='too "BIG" | too\nsmall')],
    "web_events": [make_event()],
}


@pytest.fixture
def sources(tmp_path) -> str:
    return build.write_source_folder(tmp_path / "sources", **RECORDS)


def test_audit_appends_one_log_line_per_rejected_record(spark, sources, tmp_path):
    log_dir = tmp_path / "log"
    run_reject_audit(spark, sources, str(log_dir))
    expected = [
        ("INFO", "orders", 1, "duplicate order_id"),
        ("INFO", "returns", 1, " Missing values in : order_id"),
    ]
    assert_same_rows(
        run_reject_audit(spark, sources, str(log_dir)).drop("logged_at"), expected
    )
    assert_same_rows(
        read_reject_log(spark, str(log_dir)).drop("logged_at"), expected * 2
    )

    lines = [
        line
        for part_file in log_dir.rglob("part-*")
        for line in part_file.read_text().splitlines()
    ]
    messages = [json.loads(line.split(" | ", 2)[2]) for line in lines]
    message = next(
        message for message in messages if message["table_name"] == "returns"
    )
    assert (message["order_id"], message["reason"]) == (None, 'Too "big" | too\nsmall')


def test_corrections_are_idempotent(spark, warehouse):
    orders = [
        make_order("O1", quantity="0"),
        make_order("O2", quantity=None),
        make_order("O3", currency="EUR"),
    ]
    products = [make_product(), make_product("P2", unit_price=0.0, category="maße")]
    returns = [make_return("O2"), make_return("O3")]
    shop = build.shop(spark, orders=orders, products=products, returns=returns)
    warehouse.store_all({"sales": shop.fact_sales, "products": shop.dim_products})
    for _ in range(2):
        sales_df = maintenance.purge_sales(warehouse.table("sales")).read()
        assert_same_rows(sales_df.select("order_id"), [("O2",)])
        assert "customer_id" not in sales_df.columns
        products_df = maintenance.mark_unpriced_products(
            warehouse.table("products")
        ).read()
        expected = [("KITCHEN", "Medium"), ("MASSE", "Unpriced")]
        assert_same_rows(products_df.select("category", "price_tier"), expected)


def test_inserted_rows_are_matched_by_column_name(spark, warehouse):
    table = warehouse.table("t").replace(
        spark.sql("SELECT 1 AS a, 'x' AS b, true AS c")
    )
    maintenance.insert_by_name(
        table, build.make_df(spark, "b string, a int", [("y", 2)])
    )
    assert_same_rows(table.read(), [(1, "x", True), (2, "y", None)])
    with pytest.raises(ValueError, match="no columns"):
        maintenance.insert_by_name(table, spark.range(1))


def test_incremental_load_matches_full_refresh(spark, warehouse):
    orders = [make_order("O1"), make_order("O2", amount="x"), make_order(None)]
    orders += [
        make_order("O2"),
        make_order("O3"),
        make_order(None),
        make_order("O4"),
        make_order("O1"),
    ]
    orders = build.with_seq(orders)
    returns = build.with_seq([make_return("O3"), make_return("O1"), make_return("O1")])
    products = [make_product(), make_product()]
    loader = IncrementalSales(warehouse, build.shop(spark, products=products).master)

    def load_batch(batch_id: int) -> None:
        new_orders_df = build.make_extracted_df(
            spark, "orders", orders[3 * batch_id : 3 * batch_id + 3]
        )
        loader.merge(
            batch_id,
            new_orders_df,
            build.make_extracted_df(spark, "returns", [returns[batch_id]]),
        )

    def assert_return_flags(expected_flags: dict[str, bool]) -> None:
        sales_df = loader.fact_sales().select("order_id", "is_returned")
        assert_same_rows(sales_df, [*expected_flags.items()] * len(products))

    load_batch(0)
    assert_return_flags({"O1": False})
    with pytest.raises(ValueError, match="delivery 1 must come first"):
        load_batch(2)
    with stop_before_committing("sales", 1):
        load_batch(1)
    assert_return_flags({"O1": False})
    load_batch(1)
    load_batch(1)
    assert_return_flags({"O1": True, "O3": True})
    load_batch(2)

    full_refresh = build.shop(spark, orders=orders, returns=returns, products=products)
    assert_same_rows(loader.fact_sales(), full_refresh.fact_sales)
    assert_same_rows(loader.orders.read(), full_refresh.judged("orders"))


def test_batch_is_skipped_when_only_a_later_version_remains(spark, warehouse):
    shop = build.shop(spark, orders=[make_order()])
    loader = IncrementalSales(warehouse, shop.master)
    cdc_table = CustomerCdcTable(warehouse)
    for compacted_table in (loader.sales, cdc_table.table):
        compacted_table.replace(
            spark.sql("SELECT 1 order_id, 1 listing, 1 customer_id"), version=16
        )
    loader.merge(3, shop.sources["orders"], shop.sources["returns"])
    cdc_table.merge(
        3,
        build.make_customer_edits_df(spark, [make_customer_edit(1, "delete", "C1", 1)]),
    )
    assert not loader.orders.exists() and not cdc_table.edits.exists()


@pytest.mark.parametrize("newest_first", [False, True])
def test_cdc_merge_keeps_latest_edit_regardless_of_arrival_order(
    spark, warehouse, newest_first
):
    older_edits = [
        make_customer_edit(1, "update", "C1", 1),
        make_customer_edit(2, "delete", "C2", 1),
        make_customer_edit(3, "update", "C5", 3),
    ]
    newer_edits = [
        make_customer_edit(4, " DELETE", "c1", 2),
        make_customer_edit(5, "insert", "C2", 2, name=None),
        make_customer_edit(6, "update", "C5", 3, name="tie winner"),
        make_customer_edit(7, "delete", "C9", 2),
    ]
    invalid_edits = [
        make_customer_edit(8, "merge", "C3", 9),
        make_customer_edit(9, "delete", "C3", None),
        make_customer_edit(10, "insert", None, 9),
    ]
    initial_customers = [
        make_customer("C1"),
        make_customer("C2"),
        make_customer("C3"),
        make_customer("C3", name="later record"),
    ]
    batches = [older_edits + invalid_edits, newer_edits + newer_edits]

    cdc_table = CustomerCdcTable(warehouse)
    cdc_table.start_from(build.shop(spark, customers=initial_customers).customers)
    for batch_id, edits in enumerate(reversed(batches) if newest_first else batches, 1):
        with stop_before_committing("customers", batch_id):
            cdc_table.merge(batch_id, build.make_customer_edits_df(spark, edits))
        cdc_table.merge(batch_id, build.make_customer_edits_df(spark, edits))

    expected = [("C2", None, 5), ("C3", "Later Record", None), ("C5", "Tie Winner", 6)]
    assert_same_rows(
        cdc_table.current().select("customer_id", "name", "last_edit_id"), expected
    )
    assert_same_rows(
        cdc_table.edits.quarantine().select("edit_id"), [(8,), (9,), (10,)]
    )


def test_scd2_history_has_gaps_where_customer_was_deleted(spark):
    edits = [
        make_customer_edit(4, "insert", "C1", 5),
        make_customer_edit(1, "delete", "C1", 3),
        make_customer_edit(5, "insert", "C2", 1),
    ]
    edits += [
        make_customer_edit(2, "update", "C1", 2),
        make_customer_edit(3, "update", "C1", 2),
        make_customer_edit(3, "update", "C1", 2),
    ]
    cleaned_edits_df = clean_edits(build.make_customer_edits_df(spark, edits))
    history_df = build_scd2_history(build.shop(spark).customers, cleaned_edits_df)
    intervals_df = history_df.selectExpr(
        "customer_id", "edit_id", "day(valid_from)", "day(valid_to)"
    )
    expected = [
        ("C1", None, None, 2),
        ("C1", 3, 2, 3),
        ("C1", 4, 5, None),
        ("C2", 5, 1, None),
    ]
    assert_same_rows(intervals_df, expected)


def test_replay_recovers_each_order_at_most_once(spark, warehouse):
    orders = [
        make_order("O1"),
        make_order("O2", amount="x"),
        make_order("O3", customer_id="C9"),
        make_order("O1"),
    ]
    write_quarantine_tables(build.shop(spark, orders=orders, customers=[]), warehouse)
    master_data = build.shop(spark).master

    with stop_before_committing(QUARANTINE_TABLE, 1):
        replay_orders(warehouse, master_data)
    outcomes_df = replay_orders(warehouse, master_data).select("order_id", "recovered")
    assert_same_rows(outcomes_df, [("O1", True), ("O2", False), ("O3", False)])
    assert_same_rows(
        replay_orders(warehouse, master_data).select("order_id"), [("O3",)]
    )

    assert_same_rows(
        warehouse.keyed_table(RECOVERED_TABLE, ["seq"]).read().select("order_id"),
        [("O1",)],
    )
    expected_reasons = [
        validation.BAD_AMOUNT,
        validation.UNKNOWN_CUSTOMER,
        validation.DUPLICATE_ORDER,
    ]
    quarantine_df = warehouse.read(QUARANTINE_TABLE).select(
        "row_number", "reject_reason"
    )
    assert_same_rows(quarantine_df, enumerate(expected_reasons, 1))


def test_rerun_ingests_new_sales(spark, warehouse, tmp_path):
    orders = [make_order(f"O{number}") for number in range(6)]
    initial_archive = build.write_archive(tmp_path / "earlier", orders=orders[:3])
    updated_archive = build.write_archive(
        tmp_path / "later", orders=orders * 2, returns=[make_return("O1")]
    )
    assert (
        upkeep.incremental_fact_load(spark, initial_archive, warehouse.path, 2).count()
        == 3
    )
    for _ in range(2):
        sales_df = upkeep.incremental_fact_load(
            spark, updated_archive, warehouse.path, 2
        )
        assert_same_rows(
            sales_df["order_id", "is_returned"], [(f"O{n}", n == 1) for n in range(6)]
        )
        assert warehouse.table("delivered/sales").latest_version() == 2


def test_rerun_ingests_new_customers_edits_and_rejects(spark, warehouse, tmp_path):
    edits = [
        make_customer_edit(1, "insert", "C2", 1),
        make_customer_edit(2, "insert", "C3", 2),
    ]
    orders = [
        make_order(f"O{number}", customer_id=f"C{number}") for number in (2, 3, 9)
    ]
    customers = [make_customer(), make_customer("C4"), make_customer(name="renamed")]
    initial_archive = build.write_archive(
        tmp_path / "earlier", edits[:1], orders=orders[:2]
    )
    updated_archive = build.write_archive(
        tmp_path / "later", edits, orders=orders, customers=customers
    )

    def replay(archive: str):
        outcomes_df = upkeep.replay_rejected_orders(spark, archive, warehouse.path)
        return outcomes_df.select("order_id", "recovered")

    assert_same_rows(replay(initial_archive), [("O2", True), ("O3", False)])
    for _ in range(2):
        assert_same_rows(
            replay(updated_archive), [("O2", True), ("O3", True), ("O9", False)]
        )
    assert_same_rows(warehouse.read(QUARANTINE_TABLE).select("order_id"), [("O9",)])
    merged_df = upkeep.merge_customer_edits(spark, updated_archive, warehouse.path)
    expected = [
        ("C1", "Renamed"),
        ("C2", "Ada Vex"),
        ("C3", "Ada Vex"),
        ("C4", "Ada Vex"),
    ]
    assert_same_rows(merged_df.select("customer_id", "name"), expected)


def test_dml_statements_apply_atomically_and_in_order(spark, warehouse, tmp_path):
    table = warehouse.table("t").replace(
        build.make_df(spark, "a int, b int", [(1, 2), (3, None)])
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        maintenance.apply_statements(
            table, [Delete("a = 3"), Update("true", {"b": "a / 0"})]
        )
    statements = [{"where": "b > a", "set": {"a": "b", "b": "a"}}, {"delete": "b = 2"}]
    (tmp_path / "edits.json").write_text(json.dumps(statements))
    cli.main(["edit", warehouse.path, "t", str(tmp_path / "edits.json")])
    assert_same_rows(table.read(), [(2, 1), (3, None)])


def test_named_queries_respect_settings_file(spark, tmp_path):
    archive = build.write_archive(tmp_path / "archive", **RECORDS)
    settings_path = tmp_path / "rules.json"
    settings_path.write_text(
        json.dumps({"discount_percent": 5, "countries": {"atlantis": "Atlantis"}})
    )
    for name, expected in {
        "total_revenue": [(1909.55,)],
        "unmapped_countries": [],
    }.items():
        output_path = str(tmp_path / name)
        cli.main(
            [
                "query",
                name,
                archive,
                "--settings",
                str(settings_path),
                "--output",
                output_path,
            ]
        )
        assert_same_rows(spark.read.parquet(output_path), expected)


def test_correctly_billed_low_price_item_is_not_flagged_as_mispriced(spark, tmp_path):
    billed_amounts = {"O1": "300", "O2": "330"}
    orders = [
        make_order(
            order_id, quantity="100", amount=billed_amounts[order_id], currency="INR"
        )
        for order_id in billed_amounts
    ]
    products = [make_product(unit_price=3.0, currency="INR")]
    archive = build.write_archive(tmp_path, orders=orders, products=products)
    assert_same_rows(
        quality.mispriced_orders(spark, archive), [("O2", "P1", 100, 3.96, 3.6, 0.36)]
    )


def test_duplicate_dimension_keys_account_for_all_overcounted_revenue(spark, tmp_path):
    duplicated_dimensions = {
        "customers": [make_customer()] * 2,
        "products": [make_product()] * 2,
    }
    archive = build.write_archive(
        tmp_path, orders=[make_order()], **duplicated_dimensions
    )
    expected = [("customer_id", "C1", 2, 1, 180.0), ("product_id", "P1", 2, 1, 90.0)]
    assert_same_rows(quality.repeated_dimension_keys(spark, archive), expected)


def test_new_rates_recover_withdraw_and_restate_orders(spark, warehouse, tmp_path):
    rates = [
        make_rate_sheet("2024-01-01", USD=1, EUR=2, OLD=1),
        make_rate_sheet("2024-02-01", USD=1, EUR=3, NEW=1),
    ]
    orders = [
        make_order(currency, currency=currency)
        for currency in ("USD", "EUR", "OLD", "EUR")
    ]
    orders += [
        make_order("O5", product_id="P2"),
        make_order("O6", currency="NEW", product_id="P9"),
    ]
    products = [make_product(), *[make_product("P2", currency="NEW")] * 2]
    records = {"orders": orders, "products": products, "returns": [make_return("O5")]}
    archive = build.write_archive(tmp_path / "archive", exchange_rates=rates, **records)
    unknown_currency = validation.UNKNOWN_CURRENCY
    unknown_product = validation.UNKNOWN_PRODUCT
    expected = [
        (20, "EUR", "restated", None, None, 200.0, 300.0, 1, 1),
        (30, "OLD", "withdrawn", None, unknown_currency, 100.0, None, 1, 0),
        (50, "O5", "recovered", unknown_product, None, None, 100.0, 0, 2),
        (
            60,
            "O6",
            "still rejected",
            unknown_currency,
            unknown_product,
            None,
            None,
            0,
            0,
        ),
    ]
    with stop_before_committing("orders", 1):
        upkeep.restate_sales(spark, archive, warehouse.path)
    restated_sales = RestatedSales(warehouse)
    current_shop = Shop.from_archive(spark, archive)
    assert_same_rows(restated_sales.restate(current_shop.rates), expected)
    assert restated_sales.restate(current_shop.rates).isEmpty()
    assert_same_rows(restated_sales.sales.read(), current_shop.fact_sales)


def test_backfill_overwrites_only_snapshots_in_date_range(spark, warehouse):
    april, may = date(2024, 4, 1), date(2024, 5, 1)
    backfill_features(build.shop(spark, **RECORDS), warehouse, april, may)
    features_df = backfill_features(
        build.shop(spark, orders=[make_order()]), warehouse, may, may
    )
    expected = [(april, "C1", 2000.05), (april, "C2", 10.0), (may, "C1", 100.0)]
    assert_same_rows(
        features_df.select("snapshot_date", "customer_id", "total_spend_usd"), expected
    )
