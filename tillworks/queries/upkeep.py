"""Table maintenance queries: corrections, incremental loads, customer CDC and reject replay."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs import maintenance, replay
from tillworks.jobs.audit import get_rejected_rows
from tillworks.jobs.customer_edits import CustomerCdcTable
from tillworks.jobs.erasure import erase
from tillworks.jobs.incremental import IncrementalSales
from tillworks.jobs.maintenance import Delete, Statement, Update
from tillworks.jobs.restatement import RestatedSales
from tillworks.operators.rules import accepted
from tillworks.plans.edits import (
    clean_edits,
    deleted_customers,
    build_scd2_history,
    validate_edits,
)
from tillworks.plans.features import customer_features
from tillworks.plans.shop import Shop
from tillworks.queries import REPORT_DATE
from tillworks.queries.quality import clean_web_events, reject_ledger
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.archive import Archive
from tillworks.storage.scratch import brief_folder
from tillworks.storage.tables import Table, Warehouse

# Accounting adjustments: convert sales to USD, delete negligible orders and pre-orders, and keep
# only a restocking fee as revenue for returned orders.
SETTLEMENT = (
    Update(
        "currency != 'USD'",
        {
            "amount": "amount_usd",
            "net_revenue": "amount_usd - (amount_usd * 10) / 100",
            "currency": "'USD'",
        },
    ),
    Delete("quantity < 1 OR amount < 5 OR order_date > DATE '2025-06-30'"),
    Update(
        "is_returned", {"amount": "0", "amount_usd": "0", "net_revenue": "amount / 20"}
    ),
)


def insert_rows(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Copy `dim_customers`, then append the ID, name and country from each CDC insert."""
    sources = Archive(spark, archive)
    table = _copy_table(
        Shop(sources, settings), "dim_customers", Warehouse(spark, target)
    )
    edits = clean_edits(sources.customer_edits(), settings)
    inserts = edits.filter("edit_kind = 'insert' AND customer_id IS NOT NULL")
    maintenance.insert_by_name(table, inserts.select("customer_id", "name", "country"))
    return table.read()


def update_where(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Copy `dim_products`, then flag unpriced products and convert categories to upper case."""
    shop = Shop.from_archive(spark, archive, settings)
    table = _copy_table(shop, "dim_products", Warehouse(spark, target))
    return maintenance.mark_unpriced_products(table).read()


def delete_where(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Copy `fact_sales`, delete empty sales and foreign returns, and drop the customer column."""
    shop = Shop.from_archive(spark, archive, settings)
    table = _copy_table(shop, "fact_sales", Warehouse(spark, target))
    return maintenance.purge_sales(table).read()


def edit_stored_table(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    statements: Sequence[Statement] = SETTLEMENT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Copy `fact_sales`, then apply a sequence of updates and deletes atomically."""
    shop = Shop.from_archive(spark, archive, settings)
    table = _copy_table(shop, "fact_sales", Warehouse(spark, target))
    return maintenance.apply_statements(table, statements).read()


def incremental_fact_load(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    deliveries: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the sales table in batches. A rerun on the same target ingests only new rows."""
    sources = Archive(spark, archive)
    loader = IncrementalSales(
        Warehouse(spark, target), Shop(sources, settings).master, settings
    )
    loader.backfill(sources, deliveries)
    return loader.fact_sales()


def merge_customer_edits(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    deliveries: int = 2,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one row per customer, then merge the CDC feed. The latest edit takes precedence."""
    sources = Archive(spark, archive)
    cdc_table = CustomerCdcTable(Warehouse(spark, target), settings)
    cdc_table.backfill(
        Shop(sources, settings).customers, sources.customer_edits(), deliveries
    )
    return cdc_table.current()


def customer_history(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the SCD Type 2 customer history, with a validity interval for each version."""
    sources = Archive(spark, archive)
    valid_edits = accepted(validate_edits(sources.customer_edits(), settings))
    return build_scd2_history(Shop(sources, settings).customers, valid_edits)


def erase_customers(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Erase deleted customers from copies of the five tables referencing them; return row counts.

    Results are written under `erased/`. The full copies are staged in a temporary directory scoped
    to this call, so no version under `erased/` contains a customer deleted before it was written.
    """
    sources = Archive(spark, archive)
    shop = Shop(sources, settings)
    output = Warehouse(spark, target and f"{target}/erased")
    deleted = deleted_customers(
        accepted(validate_edits(sources.customer_edits(), settings))
    )
    with brief_folder(spark, "copies") as staging_dir:
        staging = Warehouse(spark, staging_dir)
        sales = staging.store("fact_sales", shop.fact_sales)
        other_tables = {
            "dim_customers": shop.dim_customers,
            "feature_customers": customer_features(
                sales, shop.product_events, REPORT_DATE
            ),
            "clean_web_events": clean_web_events(spark, archive, settings),
            "reject_ledger": reject_ledger(spark, archive, staging_dir, settings),
        }
        return erase(
            deleted, staging, output, ["fact_sales", *staging.store_all(other_tables)]
        )


def replay_rejected_orders(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge customer edits, then revalidate orders quarantined for an unknown customer."""
    shop = Shop.from_archive(spark, archive, settings)
    warehouse = Warehouse(spark, target)
    replay.quarantine_new_rejects(warehouse, get_rejected_rows(shop, "orders"))
    merged_customers = merge_customer_edits(
        spark, archive, warehouse.path, settings=settings
    )
    replay.replay_orders(
        warehouse, shop.master._replace(customers=merged_customers), settings
    )
    return replay.get_outcomes_table(warehouse).read()


def restate_sales(
    spark: SparkSession,
    archive: str,
    target: str | None = None,
    earlier_sheet: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write sales using an earlier rate sheet, restate at current rates and return the changes."""
    sources = Archive(spark, archive)
    sales = RestatedSales(Warehouse(spark, target), settings)
    sales.start_from(Shop(sources.under_sheet(earlier_sheet), settings))
    return sales.restate(Shop(sources, settings).rates)


def _copy_table(shop: Shop, name: str, warehouse: Warehouse) -> Table:
    """Write a copy of a shop table under `copies/`, leaving the live table unchanged."""
    return warehouse.table(f"copies/{name}").replace(getattr(shop, name))
