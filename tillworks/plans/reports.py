"""The five standard sales reports.

Reports are built from additive metrics: `order_count`, `returned_count` and an exact `revenue`.
Individual sales and their subtotals have the same metric columns, so several reports can share one
scan of the fact table and still reconcile to the cent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.labels import ALL, format_day, fill_unknown
from tillworks.functions.money import (
    to_exact_amount,
    exact_sum,
    exact_multiply,
    percentage,
    round_to_cents,
    exact_to_double,
)
from tillworks.operators.joins import lookup
from tillworks.operators.rows import union_all
from tillworks.storage.scratch import materialise


def to_metrics(sales: DataFrame) -> DataFrame:
    """Add the additive metric columns to each sale."""
    return sales.withColumns(
        {
            "order_count": F.expr("1L"),
            "returned_count": F.expr("if(is_returned, 1L, 0L)"),
            "revenue": to_exact_amount(F.col("net_revenue")),
        }
    )


def metric_aggregates() -> list[Column]:
    """Return aggregate expressions that sum the metric columns."""
    return [
        F.sum("order_count").alias("order_count"),
        F.sum("returned_count").alias("returned_count"),
        exact_sum(F.col("revenue")).alias("revenue"),
    ]


def subtotal(metrics: DataFrame, *group_cols: str) -> DataFrame:
    """Sum metrics by `group_cols`, or return the grand total if none are given."""
    return metrics.groupBy(*group_cols).agg(*metric_aggregates())


def with_customer(
    sales: DataFrame, customers: DataFrame, *attributes: str
) -> DataFrame:
    """Join customer attributes to sales, with the count of matching customer rows as `records`.

    A sale counts once per customer record. Using that count as a weight avoids join fan-out and
    keeps the join linear, even when a high-volume customer has many duplicate records.
    """
    weights = customers.groupBy("customer_id", *attributes).agg(
        F.count("*").alias("records")
    )
    return lookup(sales, weights, ["customer_id"], "inner")


def metrics_with_country(
    sales: DataFrame, customers: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum metrics by customer and `group_cols`, join country and weight by customer records."""
    joined = with_customer(
        subtotal(to_metrics(sales), "customer_id", *group_cols), customers, "country"
    )
    counts = {
        name: F.col(name) * F.col("records")
        for name in ("order_count", "returned_count")
    }
    return joined.withColumns(
        counts | {"revenue": exact_multiply(F.col("revenue"), F.col("records"))}
    )


def _revenue_by(metrics: DataFrame, column: str) -> DataFrame:
    return metrics.groupBy(column).agg(
        round_to_cents(exact_sum(F.col("revenue"))).alias("revenue")
    )


def total_revenue(metrics: DataFrame) -> DataFrame:
    """Return one row with total discounted revenue (null if there are no sales)."""
    return metrics.agg(
        round_to_cents(exact_sum(F.col("revenue"))).alias("total_revenue")
    )


def return_rate(metrics: DataFrame) -> DataFrame:
    """Return one row with the percentage of sales returned (null if there are no sales)."""
    rate = percentage(F.sum("returned_count"), F.sum("order_count"))
    return metrics.agg(rate.alias("return_rate"))


def revenue_by_tier(metrics: DataFrame) -> DataFrame:
    """Return revenue per price tier, sorted by ascending revenue."""
    return _revenue_by(metrics, "price_tier").orderBy("revenue", "price_tier")


def revenue_by_country(metrics: DataFrame) -> DataFrame:
    """Return revenue per country, highest first. Unmapped countries are grouped under null."""
    return _revenue_by(metrics, "country").orderBy(F.desc("revenue"), "country")


def revenue_over_time(metrics: DataFrame) -> DataFrame:
    """Return daily revenue in date order, omitting days with no sales."""
    return _revenue_by(metrics, "order_date").orderBy("order_date")


def report_lines(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Union all five reports as `report`, `label` and `value` rows, using two scans of the sales.

    `unrounded` is the revenue before it is rounded to the cent.
    """
    daily = materialise(
        subtotal(to_metrics(sales), "order_date", "price_tier"), "daily"
    )
    by_country = subtotal(metrics_with_country(sales, customers), "country")
    revenue_reports = {
        "total_revenue": (subtotal(daily), F.lit(ALL)),
        "revenue_by_tier": (subtotal(daily, "price_tier"), F.col("price_tier")),
        "revenue_by_country": (by_country, fill_unknown(F.col("country"))),
        "revenue_over_time": (
            subtotal(daily, "order_date"),
            format_day(F.col("order_date")),
        ),
    }
    values = round_to_cents(F.col("revenue")), exact_to_double(F.col("revenue"))
    lines = [
        df.select(F.lit(name), label, *values)
        for name, (df, label) in revenue_reports.items()
    ]
    rate = return_rate(daily).select(
        F.lit("return_rate"), F.lit(ALL), "return_rate", F.lit(None)
    )
    return union_all(
        df.toDF("report", "label", "value", "unrounded") for df in [*lines, rate]
    )
