"""Revenue analysis beyond the standard reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.labels import ALL, format_day, format_month, fill_unknown
from tillworks.functions.money import (
    sum_money,
    apply_discount,
    convert_to_usd,
    price_tier,
    round_to_cents,
)
from tillworks.operators.joins import lookup
from tillworks.operators.rows import union_all
from tillworks.plans import reports
from tillworks.settings import DEFAULTS, Settings
from tillworks.sources.extraction import explode_rates
from tillworks.storage.scratch import materialise


def restate_in_dollars(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare reported revenue and price tier with their USD equivalents, per currency."""
    tier = price_tier(
        F.col("unit_price_usd"), settings.medium_tier_from, settings.high_tier_from
    )
    return sales.groupBy("currency", "price_tier", tier.alias("usd_tier")).agg(
        F.count("*").alias("order_count"),
        sum_money(F.col("net_revenue")).alias("reported_revenue"),
        sum_money(apply_discount(F.col("amount_usd"), settings.discount_percent)).alias(
            "revenue_usd"
        ),
    )


def convert_at_historical_rates(
    orders: DataFrame, rate_snapshots: DataFrame
) -> DataFrame:
    """Convert each order to USD using the latest rate snapshot on or before its order date.

    The as-of join is resolved once per calendar day, then equi-joined back to the orders.
    If that snapshot has no rate for the currency, there is no fallback to another snapshot.
    """
    output_cols = ["order_id", "order_date", "currency", "amount_usd"]
    day = format_day(F.col("order_date")).alias("day")
    orders = materialise(orders.select(*output_cols, "amount", day), "orders")

    days = union_all(
        [orders.select("day"), rate_snapshots.selectExpr("as_of AS day", "as_of")]
    )
    calendar = days.groupBy("day").agg(F.max("as_of").alias("issued"))
    as_of_dates = calendar.select(
        "day", F.max("issued").over(Window.orderBy("day")).alias("as_of")
    )

    orders_with_as_of = lookup(orders, materialise(as_of_dates, "calendar"), ["day"])
    with_rates = lookup(
        orders_with_as_of, explode_rates(rate_snapshots), ["as_of", "currency"]
    )
    return with_rates.select(
        *output_cols,
        F.col("as_of").alias("rate_as_of"),
        convert_to_usd(F.col("amount"), F.col("rate")).alias("dated_amount_usd"),
    )


def revenue_cube(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Cube the sales metrics by month, country and price tier, labelling subtotals "all"."""
    dimensions = ["order_month", "country", "price_tier"]
    sales_with_month = sales.withColumn(
        "order_month", format_month(F.col("order_date"))
    )
    metrics = reports.metrics_with_country(
        sales_with_month, customers, "order_month", "price_tier"
    )
    metrics = metrics.withColumn("country", fill_unknown(F.col("country")))
    # Pre-aggregate to the finest grain, since the cube expands each row into eight grouping sets.
    cube = (
        reports.subtotal(metrics, *dimensions)
        .cube(*dimensions)
        .agg(*reports.metric_aggregates())
    )
    return cube.fillna(ALL, dimensions).withColumn(
        "revenue", round_to_cents(F.col("revenue"))
    )


def trend(daily_revenue: DataFrame) -> DataFrame:
    """Zero-fill gaps in daily revenue and add a seven-day moving average and a running total.

    The unpartitioned windows process only one row per calendar day, regardless of sales volume.
    """
    date_window = Window.orderBy("order_date")
    end_date = F.coalesce(
        F.date_sub(F.lead("order_date").over(date_window), 1), "order_date"
    )
    date_ranges = daily_revenue.withColumn("days", F.sequence("order_date", end_date))
    days = date_ranges.select(
        F.posexplode("days").alias("days_after", "order_date"), "revenue"
    )
    series = days.selectExpr("order_date", "if(days_after = 0, revenue, 0D) AS revenue")
    cumulative_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    return series.withColumns(
        {
            "average_7d": F.avg("revenue").over(date_window.rowsBetween(-6, 0)),
            "running_total": F.sum("revenue").over(cumulative_window),
        }
    )


def spend_by(sales: DataFrame, customers: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate order count, spend and averages by the given customer attributes.

    Customer records with a null in any of the attributes are excluded.
    """
    totals = sales.groupBy("customer_id").agg(
        F.count("*").alias("orders"),
        F.sum("amount_usd").alias("spend"),
        F.sum(F.col("quantity").cast("double")).alias("units"),
        F.count("quantity").alias("counted"),
    )
    joined = reports.with_customer(
        totals, customers.dropna(subset=attributes), *attributes
    )
    orders, spend, qty_sum, qty_count = (
        F.expr(f"sum({c} * records)") for c in totals.columns[1:]
    )
    return joined.groupBy(*attributes).agg(
        orders.alias("order_count"),
        spend.alias("amount_usd_sum"),
        (spend / orders).alias("amount_usd_mean"),
        F.try_divide(qty_sum, qty_count).alias("quantity_mean"),
    )


def order_value_quantiles(
    sales: DataFrame, quantiles: Mapping[str, float], accuracy: int = 2_000
) -> DataFrame:
    """Approximate `amount_usd` quantiles per month and tier (relative rank error 1 / `accuracy`)."""
    month = format_month(F.col("order_date")).alias("order_month")
    estimates = sales.groupBy(month, "price_tier").agg(
        F.count("*").alias("order_count"),
        F.percentile_approx("amount_usd", list(quantiles.values()), accuracy).alias(
            "estimates"
        ),
    )
    quantile_cols = {
        name: F.get("estimates", index) for index, name in enumerate(quantiles)
    }
    return estimates.withColumns(quantile_cols).drop("estimates")
