"""Customer churn, cohort retention and account linking."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.graph import connected_components
from tillworks.operators.joins import semi_join, lookup
from tillworks.operators.rows import filter_without_pushdown
from tillworks.storage.scratch import materialise


def churn_by_country(
    orders: DataFrame, customers: DataFrame, as_of: date, idle_days: int
) -> DataFrame:
    """Return each country's share of buyers inactive for more than `idle_days` before `as_of`."""
    prior_orders = orders.filter(F.col("order_date") < as_of)
    is_churned = F.datediff(F.lit(as_of), F.max("order_date")) > idle_days
    buyers = prior_orders.groupBy("customer_id").agg(is_churned.alias("idle"))
    countries = customers.groupBy("customer_id").agg(
        F.min_by("country", "seq").alias("country")
    )
    by_country = buyers.join(countries, "customer_id").groupBy("country")
    return by_country.agg(
        F.count("*").alias("buyers"),
        F.count_if("idle").alias("churned"),
        (F.count_if("idle") / F.count("*")).alias("churn_rate"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    # The set stays small: one entry per calendar month, however many orders a customer places.
    activity = orders.groupBy("customer_id").agg(
        F.collect_set(F.trunc("order_date", "month")).alias("months")
    )
    months = activity.selectExpr(
        "array_min(months) AS cohort_month", "explode(months) AS month"
    )
    counts = months.groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
    )


def linked_accounts(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Group customers transitively linked by shared sessions, keyed by the smallest customer id."""
    visits = filter_without_pushdown(
        events.select("session", "customer_id").distinct(), F.expr("session != ''")
    )
    visits = materialise(semi_join(visits, customers, "customer_id"), "visits")
    # Linking to the session's smallest id connects all its customers with only one edge each.
    min_ids = visits.groupBy("session").agg(F.min("customer_id").alias("anchor"))
    edges = lookup(visits, min_ids, ["session"], "inner").select(
        "customer_id", "anchor"
    )
    components = connected_components(edges).toDF("customer_id", "group_id")

    accounts = (
        customers.select("customer_id")
        .distinct()
        .join(components, "customer_id", "left")
    )
    accounts = accounts.withColumn("group_id", F.coalesce("group_id", "customer_id"))
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return lookup(accounts, group_sizes, ["group_id"]).fillna({"group_size": 1})
