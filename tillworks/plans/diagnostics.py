"""Data quality diagnostics that measure the impact of the load's rules and test its assumptions."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import (
    sum_money,
    apply_discount,
    to_exact_amount,
    exact_sum,
    exact_multiply,
    round_half_even,
    round_to_cents,
)
from tillworks.functions.text import map_values
from tillworks.operators.dedup import duplicate_groups
from tillworks.operators.joins import lookup
from tillworks.operators.rows import union_all
from tillworks.operators.rules import REASON
from tillworks.plans.validation import MasterData, validate_deduplicated_orders
from tillworks.settings import DEFAULTS, Settings

_DOLLAR_COLUMNS = ("amount_usd", "unit_price_usd", "total_spend_usd")


def lost_corrections(
    cleaned_orders: DataFrame, master: MasterData, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find orders lost because deduplication keeps an invalid first row over a later valid one."""
    duplicates = duplicate_groups(cleaned_orders, ["order_id"]).hint("rebalance", "seq")
    validated = validate_deduplicated_orders(duplicates, master, settings)
    valid_seq = F.when(F.isnull(REASON), F.col("seq"))
    per_order = validated.groupBy("order_id").agg(
        F.min("seq").alias("first_seq"),
        F.min_by(REASON, "seq").alias("first_reason"),
        F.min(valid_seq).alias("valid_seq"),
        F.min_by("amount_usd", valid_seq).alias("amount_usd"),
    )
    return per_order.filter("valid_seq > first_seq")


def double_counted_revenue(
    orders: DataFrame, master: MasterData, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate dimension keys and the extra revenue caused by their join fan-out.

    Fan-out is multiplicative: each customer record counts an order once per product record. The
    extra revenue across all keys therefore sums to the overstatement in the country report.
    """
    dimensions = {"customer_id": master.customers, "product_id": master.products}
    keys = union_all(
        df.select(F.lit(key).alias("key_name"), F.col(key).alias("key"))
        for key, df in dimensions.items()
    )
    duplicates = (
        keys.groupBy(*keys.columns)
        .agg(F.count("*").alias("listings"))
        .filter("listings > 1")
    )

    revenue = apply_discount(F.col(settings.revenue_base), settings.discount_percent)
    product_counts = master.products.groupBy("product_id").agg(
        F.count("*").alias("sales")
    )
    sales = lookup(orders, product_counts, ["product_id"]).withColumn(
        "revenue", revenue
    )
    sales = sales.unpivot(["revenue", "sales"], list(dimensions), *keys.columns)
    affected = lookup(sales, duplicates, keys.columns, "inner").groupBy(*keys.columns)
    extra_copies = F.expr("(listings - 1) * if(key_name = 'customer_id', sales, 1)")
    extra_revenue = round_to_cents(
        exact_sum(exact_multiply(to_exact_amount(F.col("revenue")), extra_copies))
    )
    impact = affected.agg(
        F.count("*").alias("order_count"), extra_revenue.alias("extra_revenue")
    )
    return duplicates.join(impact, keys.columns, "left").fillna(0)


def find_mispriced_orders(
    orders: DataFrame, master: MasterData, tolerance: float
) -> DataFrame:
    """Find orders whose USD amount is outside a relative `tolerance` of quantity times list price.

    The load assumes the amount is the line total. If a product has several list prices, any price
    in their range passes. Orders without a quantity or list price cannot be checked. Only the
    line total is rounded to the cent, since a unit price may be just a few cents.
    """
    with_rates = lookup(
        master.products, master.rates.select("currency", "rate"), ["currency"]
    )
    price_usd = F.expr("unit_price * rate")
    price_ranges = with_rates.groupBy("product_id").agg(
        F.min(price_usd).alias("low"), F.max(price_usd).alias("high")
    )
    min_total, max_total = (
        round_half_even(F.col("quantity") * F.col(bound)) for bound in ("low", "high")
    )
    expected = F.least(F.greatest("amount_usd", min_total), max_total)
    priced = lookup(orders, price_ranges, ["product_id"]).withColumn(
        "expected_usd", expected
    )
    deviation = F.expr("amount_usd - expected_usd")
    return priced.filter(F.abs(deviation) > F.abs("expected_usd") * tolerance).select(
        "order_id",
        "product_id",
        "quantity",
        "amount_usd",
        "expected_usd",
        deviation.alias("gap_usd"),
    )


def unmapped_countries(
    cleaned_customers: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count customer records for each country spelling missing from the configured mapping."""
    country_counts = cleaned_customers.groupBy("country").agg(
        F.count("*").alias("records")
    )
    is_unmapped = F.isnotnull("country") & F.isnull(
        map_values(F.col("country"), settings.countries)
    )
    return country_counts.filter(is_unmapped).withColumnRenamed("country", "spelling")


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute reconciliation totals: rows, distinct first-column ids and finite USD amounts."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        usd_cols = [column for column in _DOLLAR_COLUMNS if column in df.columns]
        amount_usd = F.coalesce(*usd_cols, F.lit(None).cast("double"))
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(df.columns[0]).alias("id_count"),
            sum_money(F.when(F.abs(amount_usd) < math.inf, amount_usd)).alias(
                "usd_total"
            ),
        )

    return union_all(compute_totals(name, df) for name, df in tables.items())
