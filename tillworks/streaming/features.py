"""Incrementally maintain the customer feature table from orders, returns and web events."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import semi_join, salted_semi_join, lookup
from tillworks.operators.rows import union_all
from tillworks.plans import star
from tillworks.plans.features import with_order_metrics
from tillworks.plans.sessions import VISIT
from tillworks.plans.shop import Shop
from tillworks.storage.tables import KeyedTable
from tillworks.streaming.job import ValidatingJob
from tillworks.streaming.orders import order_states

_SUMS = ("total_orders", "total_spend_usd", "returned_orders", "sessions_count")


class CustomerFeatures(ValidatingJob):
    """Adds each batch's new sales, first returns and new sessions to per-customer totals."""

    sources = ("orders", "returns", "web_events")

    # An order is revalidated when its return arrives, and must get the same result.
    keeps_first_master = True

    @property
    def totals(self) -> KeyedTable:
        return self.store.keyed_table("customer_totals", ["customer_id"])

    def feeds(self, shop: Shop) -> dict[str, DataFrame]:
        orders = shop.cleaned("orders")
        events = shop.complete_events
        if self.settings.check_event_products:
            events = salted_semi_join(
                events, self.master.products, "product_id", spread="seq"
            )
        return {
            "states": order_states(orders, shop.returns),
            "orders": orders.select("seq"),
            "returns": shop.returns.select("seq"),
            "visits": _event_counts(events),
            "events": events.select(*VISIT),
        }

    def apply(self, batch_id: int, batch: Mapping[str, DataFrame]) -> None:
        increments = union_all([self._new_sales(batch), self._new_visits(batch)])
        agg_exprs = [F.sum(name).alias(name) for name in _SUMS]
        agg_exprs.append(F.max("max_order_date").alias("max_order_date"))
        self.accumulate(self.totals, batch_id, increments, agg_exprs)

    def result(self, as_of: date | None = None) -> DataFrame:
        """Return features for customers with at least one order.

        Recency is computed at read time relative to `as_of`, which defaults to today.
        """
        buyers = self.totals.read().filter("total_orders > 0")
        features = with_order_metrics(buyers, as_of or date.today())
        return features.select(*star.TABLES["feature_customers"])

    def _new_sales(self, batch: Mapping[str, DataFrame]) -> DataFrame:
        """Compute the batch's sales and return increments.

        A sale is counted in the batch where its order first appears, and is counted as returned
        once both the order and a return have arrived.
        """
        batch_orders = batch["orders"].selectExpr("seq", "true AS ordered_now")
        batch_returns = batch["returns"].selectExpr(
            "seq AS first_return", "true AS returned_now"
        )
        states = batch["states"].join(batch_orders, "seq", "left")
        states = lookup(states, batch_returns, ["first_return"])
        changed = states.filter("ordered_now OR returned_now")
        return star.build_sales(changed, self.master, self.settings).selectExpr(
            "customer_id",
            "if(ordered_now, 1, 0) AS total_orders",
            "if(ordered_now, amount_usd, 0) AS total_spend_usd",
            "if(first_return IS NULL, 0, 1) AS returned_orders",
            "order_date AS max_order_date",
        )

    def _new_visits(self, batch: Mapping[str, DataFrame]) -> DataFrame:
        """Compute session count increments for visits first seen in this batch.

        A visit is new if its event count in this batch equals its count in the state store. A visit
        with a null session adds 0, which distinguishes its customer from one with no events.
        """
        batch_counts = _event_counts(batch["events"])
        new_visits = lookup(
            batch["visits"], batch_counts, batch_counts.columns, "left_semi"
        )
        new_visits = semi_join(new_visits, self.master.customers, "customer_id")
        return new_visits.selectExpr(
            "customer_id", "if(session IS NULL, 0, 1) AS sessions_count"
        )


def _event_counts(events: DataFrame) -> DataFrame:
    return events.groupBy(*VISIT).agg(F.count("*").alias("events"))
