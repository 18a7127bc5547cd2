"""Clickstream queries on sessions, carts and browsing paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.sketches import frequent_values
from tillworks.plans import customers, products, sessions, traffic
from tillworks.plans.shop import Shop
from tillworks.settings import DEFAULTS, Settings


def shared_sessions(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sessions used by more than one customer."""
    return sessions.shared_sessions(_load_cleaned_events(spark, archive, settings))


def customer_event_list(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Collect all of each customer's web events into one list, in log order."""
    return sessions.event_lists(_load_cleaned_events(spark, archive, settings))


def customer_event_pages(
    spark: SparkSession,
    archive: str,
    page_size: int = 1_000,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split each customer's event history into numbered pages to keep row size bounded."""
    return sessions.event_pages(
        _load_cleaned_events(spark, archive, settings), page_size
    )


def session_cart_removal(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each visit's event types, flagging visits with a cart removal as abandoned."""
    return sessions.visit_removals(_load_cleaned_events(spark, archive, settings))


def session_funnel(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return cart and purchase flags per visit, marking carts with no purchase as abandoned."""
    return sessions.visit_funnel(_load_cleaned_events(spark, archive, settings))


def cart_abandon_rate(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure cart abandonment per customer, both by removals and by carts with no purchase."""
    return sessions.abandonment(_load_cleaned_events(spark, archive, settings))


def event_transitions(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise transitions between event types within a visit, including exits."""
    return sessions.event_transitions(_load_cleaned_events(spark, archive, settings))


def product_conversion(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the visits in which each product was viewed, added to a cart, removed and purchased."""
    shop = Shop.from_archive(spark, archive, settings)
    return products.conversion_funnel(shop.customer_events, shop.products)


def products_carted_together(
    spark: SparkSession, archive: str, at_least: int = 2, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return product pairs that co-occur in `at_least` or more carts, with their lift."""
    shop = Shop.from_archive(spark, archive, settings)
    return products.carted_together(shop.web_events, at_least)


def product_browse_rank(
    spark: SparkSession,
    archive: str,
    damping: float = 0.85,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each product's PageRank over the graph of browsing paths."""
    shop = Shop.from_archive(spark, archive, settings)
    return products.browse_rank(shop.web_events, shop.products, damping)


def purchases_without_orders(
    spark: SparkSession,
    archive: str,
    slack_days: int = 1,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find purchase events with no matching accepted order."""
    shop = Shop.from_archive(spark, archive, settings)
    return traffic.unmatched_purchases(
        shop.web_events, shop.judged("orders"), slack_days
    )


def linked_accounts(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find connected components of accounts linked by shared sessions."""
    shop = Shop.from_archive(spark, archive, settings)
    return customers.linked_accounts(shop.product_events, shop.customers)


def approx_audience(
    spark: SparkSession, archive: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct customer and session counts per day, per month and overall."""
    return traffic.audience(_load_cleaned_events(spark, archive, settings))


def approx_frequent_keys(
    spark: SparkSession,
    archive: str,
    share: float = 0.005,
    error: float = 0.001,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find heavy-hitter customers, sessions and products in the log, with approximate counts."""
    keys = _load_cleaned_events(spark, archive, settings).select(
        "customer_id", "session", "product_id"
    )
    return frequent_values(keys, share, error)


def _load_cleaned_events(
    spark: SparkSession, archive: str, settings: Settings
) -> DataFrame:
    return Shop.from_archive(spark, archive, settings).cleaned("web_events")
