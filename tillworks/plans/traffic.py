"""Web traffic analysis: audience size, hourly volume and reconciliation against orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.labels import (
    ALL,
    format_day,
    format_hour,
    format_month,
    fill_unknown,
)
from tillworks.operators.joins import lookup
from tillworks.operators.rows import filter_without_pushdown
from tillworks.operators.rules import REASON
from tillworks.operators.sketches import distinct_estimate, distinct_sketch
from tillworks.plans.cleaning import replace_with_parsed
from tillworks.plans.sessions import ADD_TO_CART, PURCHASE, is_event


def audience(events: DataFrame) -> DataFrame:
    """Count events and approximate distinct customers and sessions by day, by month and overall.

    Events are scanned once to build daily sketches, which are merged for the coarser grains.
    """
    daily = events.groupBy(F.to_date("event_time").alias("date")).agg(
        F.count("event_time").alias("events"),
        distinct_sketch("customer_id").alias("customers"),
        distinct_sketch("session").alias("sessions"),
    )
    date = F.col("date")
    periods = {"day": format_day(date), "month": format_month(date), ALL: F.lit(ALL)}
    period_map = F.map_from_arrays(F.lit(list(periods)), F.array(*periods.values()))
    exploded = daily.filter("events > 0").select(
        "*", F.explode(period_map).alias("grain", "period")
    )
    return exploded.groupBy("grain", "period").agg(
        F.sum("events").alias("event_count"),
        distinct_estimate("customers").alias("customers"),
        distinct_estimate("sessions").alias("sessions"),
    )


def hourly_counts(validated_events: DataFrame) -> DataFrame:
    """Count accepted and rejected events, and accepted cart adds and purchases, per event hour."""
    is_valid = F.isnull(REASON)
    hour = fill_unknown(format_hour(F.col("event_time")))
    return validated_events.groupBy(hour.alias("event_hour")).agg(
        F.count_if(is_valid).alias("accepted_events"),
        F.count(REASON).alias("rejected_events"),
        F.count_if(is_valid & is_event(ADD_TO_CART)).alias("cart_adds"),
        F.count_if(is_valid & is_event(PURCHASE)).alias("purchases"),
    )


def unmatched_purchases(
    events: DataFrame, validated_orders: DataFrame, tolerance_days: int
) -> DataFrame:
    """Find purchase events with no accepted order for the same customer and product.

    Orders are exploded to every date within `tolerance_days` and aggregated by join key. Each
    purchase then matches at most one row, avoiding a many-to-many join for high-volume customers.
    """
    join_keys = ["customer_id", "product_id", "event_date"]
    purchases = filter_without_pushdown(
        events.filter(is_event(PURCHASE)), F.isnotnull("event_time")
    )
    purchases = purchases.withColumn("event_date", F.to_date("event_time")).select(
        "seq", *join_keys
    )
    days = [
        F.date_add("order_date", offset)
        for offset in range(-tolerance_days, tolerance_days + 1)
    ]
    exploded = replace_with_parsed(validated_orders).withColumn(
        "event_date", F.explode(F.array(*days))
    )
    matches = exploded.groupBy(*join_keys).agg(
        F.bool_or(F.isnull(REASON)).alias("ordered"),
        F.count(REASON).alias("rejected_matches"),
    )
    unmatched = lookup(purchases, matches, join_keys).filter("ordered IS NOT TRUE")
    return unmatched.drop("ordered").fillna({"rejected_matches": 0})
