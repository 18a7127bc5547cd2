"""Customer-level features for analytics and machine learning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.labels import percent_label
from tillworks.functions.money import round_half_even
from tillworks.plans import sessions, star

_FEATURES = star.TABLES["feature_customers"]


def order_totals(sales: DataFrame) -> DataFrame:
    """Aggregate order count, spend, returned orders and latest order date per customer."""
    return sales.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"),
        F.sum("amount_usd").alias("total_spend_usd"),
        F.count_if("is_returned").alias("returned_orders"),
        F.max("order_date").alias("max_order_date"),
    )


def visit_totals(events: DataFrame) -> DataFrame:
    """Compute the session count and cart abandonment rate for each customer with events.

    The rate is sessions with a cart removal divided by sessions with a cart addition.
    """
    visits = events.groupBy(*sessions.VISIT).agg(*sessions.cart_flags())

    def count_sessions_with(flag_col: str) -> Column:
        return F.count(F.when(F.col(flag_col), F.col("session")))

    rate = F.try_divide(
        count_sessions_with("has_removal"), count_sessions_with("has_cart")
    )
    return visits.groupBy("customer_id").agg(
        F.count("session").alias("sessions_count"), rate.alias("cart_abandon_rate")
    )


def with_order_metrics(totals: DataFrame, as_of: date | Column) -> DataFrame:
    """Add average order value, return rate and recency to the output of `order_totals`."""
    return totals.withColumns(
        {
            "avg_order_value": F.expr("total_spend_usd / total_orders"),
            "return_rate": round_half_even(F.expr("returned_orders / total_orders")),
            "days_since_last_order": F.datediff(F.lit(as_of), "max_order_date").cast(
                "bigint"
            ),
        }
    )


def customer_features_with_cart(
    sales: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Build the customer feature table with an extra `cart_abandon_rate` column.

    Web metrics are null for customers with no accepted events.
    """
    order_metrics = with_order_metrics(order_totals(sales), as_of)
    joined = order_metrics.join(visit_totals(events), "customer_id", "left")
    return joined.select(*_FEATURES, "cart_abandon_rate")


def customer_features(sales: DataFrame, events: DataFrame, as_of: date) -> DataFrame:
    """Build the warehouse feature table: orders, spend, returns, recency and web sessions."""
    return customer_features_with_cart(sales, events, as_of).drop("cart_abandon_rate")


def customer_behaviour(
    orders: DataFrame, returns: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Summarise order and cart behaviour per customer for analysts.

    Each order is counted once, and the return rate is formatted as a string such as 12.5%.
    """
    order_metrics = with_order_metrics(
        order_totals(star.flag_returned(orders, returns)), as_of
    )
    return_pct = round_half_even(F.expr("returned_orders / total_orders * 100"))
    return order_metrics.join(
        sessions.abandonment(events), "customer_id", "left"
    ).select(
        "customer_id",
        "total_orders",
        "total_spend_usd",
        "avg_order_value",
        percent_label(return_pct).alias("return_rate"),
        "max_order_date",
        "days_since_last_order",
        "sessions_count",
        "sessions_with_cart",
        "abandoned_sessions",
        "abandoned_rate",
    )
