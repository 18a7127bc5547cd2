"""Churn prediction: identify buyers who will place no order within the prediction horizon."""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.models import linear
from tillworks.operators.joins import lookup
from tillworks.plans import sessions
from tillworks.session import run_concurrently
from tillworks.storage.scratch import materialise
from tillworks.storage.tables import Table

_FEATURES = {
    "orders": "ln(total_orders)",
    "recent_orders": "log1p(recent_orders)",
    "order_value": "log1p(least(greatest(avg_order_value, 0), 1e9))",
    "return_rate": "return_rate",
    "idle_days": "ln(days_since_last_order)",
    "tenure_days": "ln(days_since_first_order)",
    # Expected number of orders since the last one, at the customer's historical order rate.
    "orders_overdue": "log1p(total_orders * days_since_last_order / days_since_first_order)",
    "sessions": "log1p(coalesce(sessions_count, 0))",
    "recent_sessions": "log1p(coalesce(recent_sessions, 0))",
    "days_unseen": "ln(least(days_since_last_visit, days_since_last_order))",
    "cart_abandon_rate": "log1p(coalesce(cart_abandon_rate, 0))",
}


class History(NamedTuple):
    """Sales with their earliest return date, and daily visits with their cart flags."""

    sales: DataFrame
    visit_days: DataFrame


def predict_churn(
    sales: DataFrame,
    dated_returns: DataFrame,
    events: DataFrame,
    cutoff: date,
    horizon_days: int,
    model_table: Table,
) -> DataFrame:
    """Score every customer who ordered before `cutoff`, including the actual `churned` label.

    The model is trained on the `horizon_days` period ending at the cutoff, so no data dated on or
    after the cutoff leaks into its features or training labels.
    """
    history = _materialise_history(sales, dated_returns, events)
    features = {name: F.expr(expr) for name, expr in _FEATURES.items()}
    training_data = _build_features_as_of(
        history, cutoff - timedelta(horizon_days), horizon_days
    )
    linear.fit(training_data, features, F.col("churned"), "binomial", model_table)
    probability = linear.predict_probability(features, model_table).alias(
        "churn_probability"
    )
    return _build_features_as_of(history, cutoff, horizon_days).select(
        "customer_id", "churned", probability
    )


def _materialise_history(
    sales: DataFrame, dated_returns: DataFrame, events: DataFrame
) -> History:
    first_returns = dated_returns.groupBy("order_id").agg(
        F.min("return_date").alias("returned_on")
    )
    sales = lookup(sales, first_returns, ["order_id"])
    event_date = F.to_date("event_time").alias("day")
    dfs = {
        "sales": sales.select("customer_id", "order_date", "amount_usd", "returned_on"),
        "visit_days": events.groupBy(*sessions.VISIT, event_date).agg(
            *sessions.cart_flags()
        ),
    }
    return History(
        **run_concurrently(
            sales.sparkSession, lambda name: materialise(dfs[name], name), dfs
        )
    )


def _build_features_as_of(
    history: History, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build each buyer's features from data before `cutoff`, and the horizon's churn label."""
    age = F.col("age")
    before_cutoff = age > 0
    is_recent = age.between(1, horizon_days)

    sales = history.sales.withColumn("age", F.datediff(F.lit(cutoff), "order_date"))
    return_count = F.count_if(before_cutoff & (F.col("returned_on") < cutoff))
    order_features = sales.groupBy("customer_id").agg(
        F.count_if(before_cutoff).alias("total_orders"),
        F.count_if(is_recent).alias("recent_orders"),
        F.avg(F.when(before_cutoff, F.col("amount_usd"))).alias("avg_order_value"),
        F.try_divide(return_count, F.count_if(before_cutoff)).alias("return_rate"),
        F.min(F.when(before_cutoff, age)).alias("days_since_last_order"),
        F.max(age).alias("days_since_first_order"),
        F.bool_and(~age.between(1 - horizon_days, 0)).alias("churned"),
    )

    visit_days = history.visit_days.withColumn(
        "age", F.datediff(F.lit(cutoff), "day")
    ).filter(before_cutoff)
    visits = visit_days.groupBy(*sessions.VISIT).agg(
        F.min(age).alias("age"),
        *[F.max(flag).alias(flag) for flag in ("has_cart", "has_removal")],
    )
    session_features = visits.groupBy("customer_id").agg(
        F.count("session").alias("sessions_count"),
        F.count_if(is_recent).alias("recent_sessions"),
        F.min(age).alias("days_since_last_visit"),
        F.try_divide(F.count_if("has_removal"), F.count_if("has_cart")).alias(
            "cart_abandon_rate"
        ),
    )
    return order_features.filter("total_orders > 0").join(
        session_features, "customer_id", "left"
    )
