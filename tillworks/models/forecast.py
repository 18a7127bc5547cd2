"""Forecast daily sales in USD per price tier.

Daily revenue is sensitive to large orders, while order counts are stable. The model therefore
forecasts total daily orders from trend, weekday and seasonality, then multiplies them by each
tier's contribution to the average order value.
"""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import sum_money
from tillworks.models import linear
from tillworks.storage.scratch import materialise
from tillworks.storage.tables import Table

# Half-life, in days, of a sale's weight in the average order value.
_HALF_LIFE = 180


def forecast_sales(
    sales: DataFrame, start_date: date, horizon_days: int, model_table: Table
) -> DataFrame:
    """Forecast `horizon_days` days from `start_date` using only earlier sales; include actuals."""
    daily_sales = sales.groupBy("order_date", "price_tier").agg(
        F.count("*").alias("orders"), sum_money(F.col("amount_usd")).alias("actual_usd")
    )
    daily_sales = materialise(daily_sales, "daily")
    history = daily_sales.withColumn(
        "age", F.datediff(F.lit(start_date), "order_date")
    ).filter("age > 0")

    features = _calendar_features(start_date)
    linear.fit(
        _daily_order_counts(history), features, F.col("orders"), "poisson", model_table
    )

    # Measure age from the latest sale so the weights cannot all underflow after a long gap.
    min_age = history.agg(F.min("age")).scalar()
    weighted = history.withColumn(
        "say", F.pow(0.5, (F.col("age") - min_age) / _HALF_LIFE)
    )
    weighted_orders = weighted.agg(F.expr("sum(say * orders)")).scalar()
    tier_revenue = weighted.groupBy("price_tier").agg(
        F.expr("sum(say * actual_usd)").alias("dollars")
    )

    forecast_date = F.explode(
        F.sequence(F.lit(start_date), F.date_add(F.lit(start_date), horizon_days - 1))
    )
    grid = tier_revenue.withColumn("order_date", forecast_date).join(
        daily_sales, ["order_date", "price_tier"], "left"
    )
    forecast = (
        linear.predict_count(features, model_table)
        * F.expr("greatest(dollars, 0)")
        / weighted_orders
    )
    actual = F.coalesce("actual_usd", F.lit(0.0)).alias("actual_usd")
    return grid.select(
        "order_date", "price_tier", actual, forecast.alias("forecast_usd")
    )


def _daily_order_counts(history: DataFrame) -> DataFrame:
    """Count orders per day, zero-filling missing days only in weeks with at least one order."""
    week_end = "date_add(order_date, (age - 1) % 7)"
    week_dates = f"explode(sequence(date_sub({week_end}, 6), {week_end})) AS order_date"
    zero_filled = history.select("order_date", "orders").unionByName(
        history.selectExpr(week_dates, "0 AS orders")
    )
    return zero_filled.groupBy("order_date").agg(F.sum("orders").alias("orders"))


def _calendar_features(start_date: date) -> linear.Features:
    # The trend saturates with age, so a single sale with a mistyped year cannot distort the fit.
    features = {"trend": F.tanh(F.datediff("order_date", F.lit(start_date)) / 1_000)}
    features |= {day.name: F.weekday("order_date") == day.value for day in calendar.Day}
    features |= {
        month.name: F.month("order_date") == month.value for month in calendar.Month
    }
    return features
