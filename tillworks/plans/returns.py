"""Reconciliation of returns against orders, and analysis of return reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import sum_money
from tillworks.operators.dedup import first_per_key, first_positions
from tillworks.operators.joins import lookup
from tillworks.operators.profiling import with_share
from tillworks.operators.rules import REASON
from tillworks.plans.cleaning import replace_with_parsed
from tillworks.plans.products import product_categories


def audit_returns(dated_returns: DataFrame, validated_orders: DataFrame) -> DataFrame:
    """Assign each return a `status` and compute `lag_days` since its accepted order.

    `validated_orders` holds the first occurrence of each order ID with its `reject_reason`.
    """
    is_valid = F.isnull(REASON)
    orders = replace_with_parsed(validated_orders).select(
        "order_id",
        is_valid.alias("passed"),
        F.when(is_valid, F.col("order_date")).alias("ordered"),
    )
    first_returns = first_positions(dated_returns, ["order_id"]).toDF(
        "order_id", "first_return"
    )
    joined = lookup(
        dated_returns, first_returns.join(orders, "order_id", "left"), ["order_id"]
    )
    lag_days = F.datediff("return_date", "ordered")
    status = (
        F.when(F.isnull("passed"), "unknown order")
        .when(~F.col("passed"), "rejected order")
        .when(F.expr("seq > first_return"), "repeat")
        .when(F.isnull("return_date"), "undated")
        .when(lag_days < 0, "before order")
        .otherwise("ok")
    )
    return joined.select(
        "seq", "order_id", status.alias("status"), lag_days.alias("lag_days")
    )


def refund_claims(
    dated_returns: DataFrame, orders: DataFrame, window_days: int
) -> DataFrame:
    """Select returns made 0 to `window_days` days (inclusive) after their accepted order."""
    claims = dated_returns.selectExpr("seq AS return_seq", "order_id", "return_date")
    matched = lookup(claims, orders, ["order_id"], "inner")
    lag_days = F.datediff("return_date", "order_date")
    return matched.filter(lag_days.between(0, window_days)).select(
        "return_seq",
        "order_id",
        "customer_id",
        "amount_usd",
        lag_days.alias("lag_days"),
    )


def reasons_by_category(
    orders: DataFrame, returns: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate the count and USD value of returned orders by category and return reason.

    Orders with multiple returns use the reason from the first one in source order.
    """
    reasons = first_per_key(
        returns.select("order_id", "seq", "reason"), ["order_id"]
    ).drop("seq")
    returned = lookup(
        orders.join(reasons, "order_id"), product_categories(products), ["product_id"]
    )
    totals = returned.groupBy("category", "reason").agg(
        F.count("*").alias("returned_orders"),
        sum_money(F.col("amount_usd")).alias("returned_usd"),
    )
    return with_share(totals, ["category"], "returned_orders", "category_share")
