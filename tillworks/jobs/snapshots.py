"""Monthly point-in-time snapshots of customer features, for training without data leakage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.rows import union_all
from tillworks.plans import star
from tillworks.plans.cleaning import with_return_dates
from tillworks.plans.features import with_order_metrics
from tillworks.plans.sessions import ADD_TO_CART, REMOVE_FROM_CART, VISIT, is_event
from tillworks.plans.shop import Shop
from tillworks.storage.scratch import briefly_materialised
from tillworks.storage.tables import Warehouse

_KEY_COLUMNS = ["snapshot_date", "customer_id"]
_SUM_COLUMNS = (
    "total_orders",
    "total_spend_usd",
    "returned_orders",
    "sessions_count",
    "carts",
    "undone",
)


def backfill_features(
    shop: Shop, warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Replace only the snapshots in the inclusive date range and return all stored snapshots."""
    table = warehouse.keyed_table(
        "training/feature_snapshots", _KEY_COLUMNS, tombstone="gone"
    )
    new_snapshots = build_feature_snapshots(shop, start_date, end_date)
    with briefly_materialised(warehouse.spark, new_snapshots, "snapshots") as snapshots:
        changes = [snapshots.withColumn("gone", F.lit(False))]
        if table.exists():
            existing = table.read().filter(
                F.col("snapshot_date").between(start_date, end_date)
            )
            changes.append(
                existing.join(snapshots, _KEY_COLUMNS, "anti").withColumn(
                    "gone", F.lit(True)
                )
            )
        return table.upsert(union_all(changes)).read().drop("gone")


def build_feature_snapshots(shop: Shop, start_date: date, end_date: date) -> DataFrame:
    """Compute features as of the first of each month for every customer with a prior order.

    A snapshot uses only data from before its date. Each sale, return and visit is counted once, in
    the first snapshot after it occurred. Snapshots are running totals of those counts, so history
    is scanned once regardless of the number of snapshots.
    """
    if start_date.day != 1 or end_date.day != 1:
        raise ValueError("snapshots are taken on the first day of a month")
    effective_month = F.greatest(
        F.add_months(F.trunc("day", "month"), 1), F.lit(start_date)
    )
    deltas = union_all(
        [_compute_sales_deltas(shop), _compute_visit_deltas(shop.product_events)]
    ).dropna(subset="day")
    monthly_deltas = deltas.groupBy("customer_id", effective_month.alias("month")).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        F.max("order_date").alias("order_date"),
    )

    customer_window = Window.partitionBy("customer_id").orderBy("month")
    window_columns = {
        name: F.sum(name).over(customer_window) for name in _SUM_COLUMNS
    } | {
        "max_order_date": F.max("order_date").over(customer_window),
        "until": F.coalesce(
            F.add_months(F.lead("month").over(customer_window), -1), F.lit(end_date)
        ),
    }
    buyer_totals = (
        monthly_deltas.filter(F.col("month") <= end_date)
        .withColumns(window_columns)
        .filter("total_orders > 0")
    )
    snapshot_dates = F.expr("explode(sequence(month, until, INTERVAL 1 MONTH))")
    snapshots = buyer_totals.withColumn("snapshot_date", snapshot_dates)
    return with_order_metrics(snapshots, F.col("snapshot_date")).select(
        "snapshot_date",
        *star.TABLES["feature_customers"],
        F.try_divide("undone", "carts").alias("cart_abandon_rate"),
    )


def _compute_sales_deltas(shop: Shop) -> DataFrame:
    """Emit sale deltas on the order date, and return deltas on the later of order and return date."""
    returns_by_order = with_return_dates(shop.returns, shop.settings).groupBy(
        "order_id"
    )
    earliest_returns = returns_by_order.agg(F.min("return_date").alias("back"))
    orders = shop.first_copies.join(earliest_returns, "order_id", "left")
    return star.build_sales(orders, shop.master, shop.settings).selectExpr(
        "customer_id",
        "order_date",
        """stack(
            2, order_date, 1, amount_usd, 0, if(back < order_date, order_date, back), 0, 0D, 1
        ) AS (day, total_orders, total_spend_usd, returned_orders)""",
    )


def _compute_visit_deltas(events: DataFrame) -> DataFrame:
    """Emit session and cart deltas for each visit.

    A visit without a session contributes 0, distinguishing its customer from one with no events.
    """

    def min_event_date(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("event_time").cast("date")))

    visits = events.groupBy(*VISIT).agg(
        F.expr("int(session IS NOT NULL) AS n"),
        min_event_date(F.lit(True)).alias("seen"),
        min_event_date(is_event(ADD_TO_CART)).alias("carted"),
        min_event_date(is_event(REMOVE_FROM_CART)).alias("removed"),
    )
    unpivot_expr = "stack(3, seen, n, 0, 0, carted, 0, n, 0, removed, 0, 0, n)"
    return visits.selectExpr(
        "customer_id", f"{unpivot_expr} AS (day, sessions_count, carts, undone)"
    )
