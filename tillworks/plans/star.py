"""The sales star schema: one fact table, two dimensions and the customer features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import apply_discount, price_tier
from tillworks.functions.text import map_values
from tillworks.operators.joins import lookup
from tillworks.plans.validation import MasterData, accepted_orders, prevalidate_orders
from tillworks.settings import DEFAULTS, Settings

# The warehouse tables and their columns, in schema order.
TABLES = {
    "fact_sales": (
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "amount",
        "currency",
        "amount_usd",
        "order_date",
        "price_tier",
        "net_revenue",
        "is_returned",
    ),
    "dim_customers": (
        "customer_id",
        "name",
        "email_present",
        "city",
        "country",
        "is_premium",
        "signup_date",
    ),
    "dim_products": (
        "product_id",
        "product_name",
        "category",
        "unit_price",
        "currency",
        "unit_price_usd",
        "price_tier",
    ),
    "feature_customers": (
        "customer_id",
        "total_orders",
        "total_spend_usd",
        "avg_order_value",
        "return_rate",
        "days_since_last_order",
        "sessions_count",
    ),
}


def enrich_customers(customers: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Standardise `country` on cleaned customers and replace `email` with `email_present`."""
    derived_cols = {
        "country": map_values(F.col("country"), settings.countries),
        "email_present": F.isnotnull("email"),
    }
    return customers.withColumns(derived_cols).drop("email")


def enrich_products(products: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add `price_tier` to accepted products."""
    tier = price_tier(
        F.col(settings.tier_base), settings.medium_tier_from, settings.high_tier_from
    )
    return products.withColumn("price_tier", tier)


def flag_returned(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Add `is_returned` to deduplicated orders, true if any return references the order.

    The join key is unique on both sides, so there is no skew, and a plain join can reuse the
    partitioning from deduplication.
    """
    returned_ids = returns.groupBy("order_id").agg(F.lit(True).alias("is_returned"))
    flagged = orders.join(returned_ids, "order_id", "left")
    return flagged.withColumn("is_returned", F.isnotnull("is_returned"))


def price_orders(
    orders: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join typed orders to product listings and compute `net_revenue`.

    Returns one row per order and matching listing. `listing` is the listing's source position.
    """
    listings = products.selectExpr(
        "product_id", "seq AS listing", "price_tier", "unit_price_usd"
    )
    revenue = apply_discount(F.col(settings.revenue_base), settings.discount_percent)
    return lookup(orders, listings, ["product_id"], "inner").withColumn(
        "net_revenue", revenue
    )


def build_sales(
    deduplicated_orders: DataFrame, master: MasterData, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate and price cleaned, deduplicated orders, joining to products only once."""
    prevalidated = accepted_orders(
        prevalidate_orders(deduplicated_orders, master, settings)
    )
    return price_orders(prevalidated, master.products, settings)
