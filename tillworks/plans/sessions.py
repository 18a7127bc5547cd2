"""Session-level clickstream analysis.

A *visit* is a (`customer_id`, `session`) pair. When several customers share a session, each has a
separate visit containing only their own events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.ordering import collect_in_order, paginate, with_lead
from tillworks.operators.profiling import with_share

# Event types used by the cart metrics.
ADD_TO_CART = "add_to_cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"

VISIT = ("customer_id", "session")


def is_event(event_type: str) -> Column:
    """Return a null-safe predicate matching events of the given type."""
    return F.equal_null("event", F.lit(event_type))


def filter_visit_events(events: DataFrame) -> DataFrame:
    """Keep events where both `customer_id` and `session` are non-null."""
    return events.filter("customer_id IS NOT NULL AND session IS NOT NULL")


def cart_flags() -> list[Column]:
    """Return aggregate expressions that flag cart additions, cart removals and purchases."""
    return [
        F.bool_or(is_event(ADD_TO_CART)).alias("has_cart"),
        F.bool_or(is_event(REMOVE_FROM_CART)).alias("has_removal"),
        F.bool_or(is_event(PURCHASE)).alias("has_purchase"),
    ]


def visit_funnel(events: DataFrame) -> DataFrame:
    """Compute funnel flags per visit, where `abandoned` means a cart addition with no purchase."""
    visits = filter_visit_events(events).groupBy(*VISIT).agg(*cart_flags())
    abandoned_expr = "has_cart AND NOT has_purchase AS abandoned"
    return visits.selectExpr(*VISIT, "has_cart", "has_purchase", abandoned_expr)


def visit_removals(events: DataFrame) -> DataFrame:
    """Collect event types and cart flags per visit, where `abandoned` means any cart removal."""
    event_types = F.sort_array(F.collect_set("event")).alias("events")
    visits = filter_visit_events(events).groupBy(*VISIT).agg(event_types)
    return visits.withColumns(
        {
            "has_cart": F.array_contains("events", ADD_TO_CART),
            "abandoned": F.array_contains("events", REMOVE_FROM_CART),
        }
    )


def abandonment(events: DataFrame) -> DataFrame:
    """Compute two cart abandonment rates per customer, relative to visits with a cart addition.

    `abandoned_rate` counts visits with a removal, and may exceed 1 because a removal can occur
    without an addition in the same visit. `unpurchased_rate` counts carts with no purchase.
    """
    visits = filter_visit_events(events).groupBy(*VISIT).agg(*cart_flags())
    cart_visits = F.count_if("has_cart")
    removal_visits = F.count_if("has_removal")
    unpurchased_visits = F.count_if(F.expr("has_cart AND NOT has_purchase"))
    return visits.groupBy("customer_id").agg(
        F.count("*").alias("sessions_count"),
        cart_visits.alias("sessions_with_cart"),
        removal_visits.alias("abandoned_sessions"),
        F.try_divide(removal_visits, cart_visits).alias("abandoned_rate"),
        unpurchased_visits.alias("unpurchased_sessions"),
        F.try_divide(unpurchased_visits, cart_visits).alias("unpurchased_rate"),
    )


def shared_sessions(events: DataFrame) -> DataFrame:
    """Return sessions used by more than one customer, with their distinct customer count."""
    visits = filter_visit_events(events).select(*VISIT).distinct()
    customer_counts = visits.groupBy("session").agg(
        F.count("*").alias("customer_count")
    )
    return customer_counts.filter("customer_count > 1")


def event_lists(events: DataFrame) -> DataFrame:
    """Collect each customer's full event history into one array, in source order."""
    customer_events = events.filter(F.isnotnull("customer_id"))
    histories = collect_in_order(
        customer_events, "customer_id", "seq", "event", "events"
    )
    return histories.withColumn("event_count", F.size("events").cast("bigint"))


def event_pages(events: DataFrame, page_size: int) -> DataFrame:
    """Paginate each customer's full event history, for histories too large to fit in one row."""
    customer_events = events.filter(F.isnotnull("customer_id"))
    return paginate(customer_events, "customer_id", "seq", "event", "events", page_size)


def steps(events: DataFrame, column: str, from_col: str, to_col: str) -> DataFrame:
    """Count transitions between consecutive `column` values within a visit, ordered by event time.

    The last event of a visit transitions to null. Events with a null time or value are skipped.
    """
    order_by = ["event_time", "seq"]
    transitions = with_lead(
        events.select(*VISIT, *order_by, column), VISIT, order_by, column, to_col
    )
    return transitions.groupBy(F.col(column).alias(from_col), to_col).agg(
        F.count("*").alias("step_count")
    )


def event_transitions(events: DataFrame) -> DataFrame:
    """Count transitions between event types, with each one's share of its `from_event` total."""
    transition_counts = steps(events, "event", "from_event", "to_event")
    return with_share(transition_counts, ["from_event"], "step_count", "share")
