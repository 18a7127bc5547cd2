"""Predict which new orders will be returned."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.models import linear
from tillworks.operators.dedup import first_per_key
from tillworks.operators.joins import lookup
from tillworks.plans.star import flag_returned
from tillworks.storage.scratch import materialise
from tillworks.storage.tables import Table

# Columns to target-encode by historical return rate, each with the prior weight (in orders) that
# smooths its rate towards the overall rate.
_PRIOR_ORDERS = {"category": 50, "product_id": 50, "customer_id": 10}


def predict_returns(
    orders: DataFrame,
    returns: DataFrame,
    products: DataFrame,
    cutoff: date,
    model_table: Table,
) -> DataFrame:
    """Train on accepted orders dated before `cutoff`, and score the return risk of the rest."""
    product_attrs = products.select("product_id", "seq", "category", "unit_price_usd")
    unique_products = first_per_key(product_attrs, ["product_id"]).drop("seq")
    enriched = lookup(flag_returned(orders, returns), unique_products, ["product_id"])
    before_cutoff = (F.col("order_date") < cutoff).alias("known")
    columns = [
        "order_id",
        "is_returned",
        "amount_usd",
        "unit_price_usd",
        *_PRIOR_ORDERS,
    ]
    enriched = materialise(enriched.select(before_cutoff, *columns), "orders")

    history = enriched.filter("known")
    overall_rate = history.selectExpr(
        "(count_if(is_returned) + 1) / (count(*) + 2)"
    ).first()[0]
    features = {
        "price": _log_dollars("unit_price_usd"),
        "amount": _log_dollars("amount_usd"),
    }
    for key, prior_weight in _PRIOR_ORDERS.items():
        stats = F.struct(
            F.count("*").alias("orders"), F.count_if("is_returned").alias("returns")
        )
        enriched = lookup(
            enriched, history.groupBy(key).agg(stats.alias(f"{key}_record")), [key]
        )
        features[f"{key}_rate"] = linear.logit(
            _leave_one_out_rate(f"{key}_record", overall_rate, prior_weight)
        )

    linear.fit(
        enriched.filter("known"),
        features,
        F.col("is_returned"),
        "binomial",
        model_table,
    )
    risk = linear.predict_probability(features, model_table).alias("return_risk")
    return enriched.filter("NOT known").select("order_id", "is_returned", risk)


def _leave_one_out_rate(
    stats_col: str, overall_rate: float, prior_weight: int
) -> Column:
    """Compute the smoothed past return rate, excluding the current order to avoid label leakage."""
    return_count = F.expr(
        f"coalesce({stats_col}.returns, 0) - int(known AND is_returned)"
    )
    order_count = F.expr(f"coalesce({stats_col}.orders, 0) - int(known)")
    return (return_count + overall_rate * prior_weight) / (order_count + prior_weight)


def _log_dollars(column: str) -> Column:
    return F.expr(f"log1p(least(greatest(coalesce({column}, amount_usd), 0), 1e9))")
