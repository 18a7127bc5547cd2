"""Restate stored products, orders and sales with new exchange rates and report the changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.operators.rules import REASON
from tillworks.plans import star, validation
from tillworks.plans.shop import Shop
from tillworks.settings import DEFAULTS, Settings
from tillworks.storage.scratch import briefly_materialised
from tillworks.storage.tables import Warehouse

# SQL expressions over a stored order, compared before and after a restatement.
_ORDER_STATE_EXPRS = {
    "reason": REASON,
    "amount_usd": f"if({REASON} IS NULL, amount_usd, NULL)",
    "fact_rows": f"if({REASON} IS NULL, listings, 0)",
}


class RestatedSales:
    """Stored validation results and sales that can be restated without rereading the sources.

    Each table is overwritten from rate-independent values. The orders table holds the previous
    state and is written last, so an interrupted restatement is safe to rerun.
    """

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULTS):
        self.spark = warehouse.spark
        self.settings = settings
        self.products = warehouse.verdict_table("restated/products")
        self.returns = warehouse.table("restated/returns")
        self.sales = warehouse.table("restated/fact_sales")
        self.orders = warehouse.verdict_table("restated/orders")

    def start_from(self, shop: Shop) -> None:
        """Initialise the tables from a shop, using its own exchange rates."""
        self.products.replace(shop.judged("products"))
        self.returns.replace(shop.returns)
        self._store(shop.judged("orders"))

    def restate(self, rates: DataFrame) -> DataFrame:
        """Apply the rates and return orders whose reason, USD amount or fact row count changed."""
        products = self.products.read().drop(REASON)
        self.products.replace(
            validation.validate_products(products, rates, self.settings)
        )
        orders = self.orders.read().withColumns(_order_state_columns("old"))
        self._store(validation.revalue_orders(orders, rates, self.products.accepted()))

        comparison = self.orders.read().withColumns(_order_state_columns("new"))
        has_changed = " OR ".join(
            f"NOT old_{name} <=> new_{name}" for name in _ORDER_STATE_EXPRS
        )
        change_type_expr = """CASE
            WHEN old_reason IS NULL THEN if(new_reason IS NULL, 'restated', 'withdrawn')
            ELSE if(new_reason IS NULL, 'recovered', 'still rejected')
        END AS change"""
        state_columns = (
            f"{prefix}_{name}"
            for name in _ORDER_STATE_EXPRS
            for prefix in ("old", "new")
        )
        return comparison.filter(has_changed).selectExpr(
            "seq", "order_id", change_type_expr, *state_columns
        )

    def _store(self, validated_orders: DataFrame) -> None:
        products = star.enrich_products(self.products.accepted(), self.settings)
        listing_counts = products.groupBy("product_id").agg(
            F.count("*").alias("listings")
        )
        orders_with_counts = lookup(
            validated_orders.drop("listings"), listing_counts, ["product_id"]
        )
        with briefly_materialised(self.spark, orders_with_counts, "orders") as orders:
            flagged_orders = star.flag_returned(
                validation.accepted_orders(orders), self.returns.read()
            )
            sales = star.price_orders(flagged_orders, products, self.settings)
            self.sales.replace(sales.select(*star.TABLES["fact_sales"]))
            self.orders.replace(orders)


def _order_state_columns(prefix: str) -> dict[str, Column]:
    return {f"{prefix}_{name}": F.expr(sql) for name, sql in _ORDER_STATE_EXPRS.items()}
